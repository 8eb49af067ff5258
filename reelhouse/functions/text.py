"""Unicode text normalisation for titles.

Spark has no built-in NFKC or full case folding, so these two small helpers run
as Arrow-batched pandas UDFs; splitting, grouping and counting stay in Spark.
"""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Ship these helpers by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SPACE_RUN = re.compile(r"\s+")


def fold_text(value: str) -> str:
    """NFKC, then full case folding."""
    return unicodedata.normalize("NFKC", value).casefold()


def normalize_title_text(value: str) -> str:
    """NFKC, full case folding, trim, and every white-space run to one space."""
    return _SPACE_RUN.sub(" ", fold_text(value)).strip()


@pandas_udf(StringType())
def _normalize_title_udf(titles: pd.Series) -> pd.Series:
    return titles.map(lambda v: None if v is None else normalize_title_text(v))


@pandas_udf(StringType())
def _fold_udf(titles: pd.Series) -> pd.Series:
    return titles.map(lambda v: None if v is None else fold_text(v))


def normalized_title(col: Column | str) -> Column:
    return _normalize_title_udf(F.col(col) if isinstance(col, str) else col)


def folded_text(col: Column | str) -> Column:
    return _fold_udf(F.col(col) if isinstance(col, str) else col)


# Tokens: maximal runs of Unicode letters and digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def title_tokens(col: Column | str) -> Column:
    """Array of word tokens of the folded text (Spark's Java regex, Unicode classes)."""
    return F.regexp_extract_all(folded_text(col), F.lit(TOKEN_PATTERN), 0)
