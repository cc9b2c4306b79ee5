"""Comparing names that were typed in different widths."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


@pandas_udf(StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Names in Unicode form NFKC without any white space; Spark has no function for that form."""
    return names.map(lambda name: None if name is None else "".join(unicodedata.normalize("NFKC", name).split()))
