"""ISO 8601 durations: validity, total seconds, interval, readable text, label.

Accepted form: weeks, days, hours, minutes and (fractional) seconds, e.g.
``PT1H5M12S``, ``P1DT2H``, ``P0D``.  The text must end in one of the unit
letters, so ``P`` and ``PT`` are invalid; years, months and signs are invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted ISO 8601 duration grammar (weeks/days/hours/minutes/seconds);
# groups 1-5 capture W, D, H, M and S.
ISO_DURATION_PATTERN = (
    r"^P(?:([0-9]+)W)?(?:([0-9]+)D)?"
    r"(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+(?:\.[0-9]+)?)S)?)?\z"
)
# A valid duration ends in one of the unit letters.
ISO_DURATION_END = r"[WDHMS]\z"

# Seconds per captured unit, in group order: week, day, hour, minute, second.
UNIT_SECONDS = (604800, 86400, 3600, 60, 1)

SHORT_LIMIT_SECONDS = 60


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_duration(text: Column | str) -> Column:
    """True when the text is a duration of the accepted form; null when null."""
    t = _col(text)
    return t.rlike(ISO_DURATION_PATTERN) & t.rlike(ISO_DURATION_END)


def duration_total_seconds(text: Column | str) -> Column:
    """Total seconds as decimal(18,6), fractions kept; null when invalid or null."""
    t = _col(text)
    total = None
    for group, factor in enumerate(UNIT_SECONDS, start=1):
        part = F.regexp_extract(t, ISO_DURATION_PATTERN, group)
        value = F.concat(F.lit("0"), part).try_cast("decimal(24,6)")  # a missing unit counts 0
        term = value * F.lit(factor).cast("decimal(7,0)")
        total = term if total is None else total + term
    return F.when(is_valid_duration(t), total.try_cast("decimal(18,6)"))


def seconds_to_interval(seconds: Column | str) -> Column:
    """decimal seconds -> INTERVAL DAY TO SECOND (microsecond precision)."""
    s = _col(seconds)
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), s)


def interval_to_seconds(interval: Column | str) -> Column:
    """INTERVAL DAY TO SECOND -> decimal(18,6) seconds (fractions kept)."""
    return _col(interval).cast("decimal(18,6)")


def duration_label(seconds: Column | str, limit: int = SHORT_LIMIT_SECONDS,
                   null_label: str | None = None) -> Column:
    """'short' below ``limit`` seconds, else 'long'; ``null_label`` for a null input."""
    s = _col(seconds)
    label = F.when(s < F.lit(limit), F.lit("short")).otherwise(F.lit("long"))
    return F.when(s.isNull(), F.lit(null_label)).otherwise(label)


def readable_duration(text: Column | str) -> Column:
    """'H:MM:SS' from one hour up, else 'M:SS'; '0:00' when null or invalid.

    Whole seconds are floored and days fold into hours.
    """
    return readable_seconds(duration_total_seconds(text))


def readable_seconds(seconds: Column | str) -> Column:
    """The text of :func:`readable_duration` for total seconds; '0:00' when null."""
    whole = F.coalesce(F.floor(_col(seconds)).cast("bigint"), F.lit(0).cast("bigint"))
    hours = F.floor(whole / 3600).cast("bigint")
    minutes = F.floor((whole % 3600) / 60).cast("bigint")
    secs = (whole % 60).cast("bigint")
    return F.when(hours > 0, F.format_string("%d:%02d:%02d", hours, minutes, secs)) \
        .otherwise(F.format_string("%d:%02d", minutes, secs))
