"""Counter texts (views, likes, comments) as the API delivers them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNTER_COLUMNS = ("view_count", "like_count", "comment_count")

# A plain counter: ASCII digits only, no sign, space, point or suffix.
DIGITS_PATTERN = r"^[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_integer(text: Column | str) -> Column:
    """Null-safe: false for null text."""
    t = _col(text)
    return F.coalesce(t.rlike(DIGITS_PATTERN), F.lit(False))


def is_malformed_counter(text: Column | str) -> Column:
    """Non-null text that is not solely ASCII digits."""
    t = _col(text)
    return t.isNotNull() & ~t.rlike(DIGITS_PATTERN)


def counter_value(text: Column | str) -> Column:
    """Null -> 0; digit text -> bigint; anything else (or beyond bigint) -> null."""
    t = _col(text)
    return (F.when(t.isNull(), F.lit(0).cast("bigint"))
            .when(t.rlike(DIGITS_PATTERN), t.try_cast("bigint")))


def counter_value_strict(text: Column | str, label: str) -> Column:
    """As :func:`counter_value`, but malformed text fails the job."""
    t = _col(text)
    value = counter_value(t)
    return F.when(t.isNotNull() & value.isNull(),
                  F.raise_error(F.concat(F.lit(f"malformed {label}: '"), t, F.lit("'")))) \
        .otherwise(value).cast("bigint")
