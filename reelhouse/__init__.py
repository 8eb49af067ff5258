"""reelhouse: a Spark warehouse for daily full snapshots of video channels.

Landed API responses become snapshot envelopes; snapshots are replayed into a
staging table, a video dimension and a statistics history; views, analytics and
a data-quality suite read those tables.  Every job is a DataFrame plan over
whole tables, so it scales out with the cluster.
"""

__all__ = ["session", "schemas"]
