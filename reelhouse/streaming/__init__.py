"""Structured Streaming jobs over a landing folder of snapshot envelopes.

Every job reads the folder with the file source (progress in a checkpoint),
processes each micro-batch in ``foreachBatch`` and commits its tables through
:class:`~reelhouse.sources.warehouse_store.WarehouseStore` with the batch id
in the commit record, so a batch replayed after a failure is recognised and
skipped: restarts neither lose nor double-apply files.
"""
