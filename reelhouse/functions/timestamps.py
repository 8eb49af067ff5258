"""ISO timestamp text -> zoneless timestamps.

The clock time is kept as written: a trailing 'Z' or '+02:00' is dropped without
shifting, as a zoneless warehouse column stores it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'YYYY-MM-DDTHH:MM:SS', optional fraction, optional 'Z' or +hh:mm / -hh:mm.
ISO_TIMESTAMP_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)"
    r"(?:Z|[+-][0-9]{2}:[0-9]{2})?\z"
)


def iso_to_ntz(text: Column | str) -> Column:
    """Parse ISO text to TIMESTAMP_NTZ; null when null or not parseable."""
    t = F.col(text) if isinstance(text, str) else text
    local = F.regexp_extract(t, ISO_TIMESTAMP_PATTERN, 1)
    return F.when(t.rlike(ISO_TIMESTAMP_PATTERN), local.try_cast("timestamp_ntz"))


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """(later - earlier) in hours as a double, microseconds kept."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return F.timestamp_diff("MICROSECOND", b, a).cast("double") / F.lit(3600_000_000.0)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole seconds from earlier to later (floored)."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    micros = F.timestamp_diff("MICROSECOND", b, a)
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")
