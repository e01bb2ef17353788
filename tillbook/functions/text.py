"""Text normalisation for matching labels that differ only in form.

Spark has no built-in Unicode normalisation, so NFC runs in a vectorised
pandas UDF (Arrow batches, no per-row round trip).  Callers apply it to
distinct values only, after an aggregation, so the Python work grows with the
vocabulary rather than with the number of rows.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.functions.parsing import squeezed


@F.pandas_udf(T.StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode normal form C of each value (composed accents)."""
    return text.str.normalize("NFC")


def normalized_form(c: Column | str) -> Column:
    """NFC, outer white space removed, inner runs squeezed to one space, lower case."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(squeezed(nfc(col)))
