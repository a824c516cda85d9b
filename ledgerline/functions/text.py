"""Text keys that need Unicode normalisation, which Spark SQL has no built-in for."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def location_key(c) -> Column:
    """NFC form, trimmed, inner white space collapsed to one space, upper case.

    An Arrow-batched pandas UDF. The function is built here so it is shipped to the Python
    workers by value and needs no package installed on them.
    """

    def key(s: pd.Series) -> pd.Series:
        import unicodedata

        def one(v):
            if v is None:
                return None
            return " ".join(unicodedata.normalize("NFC", v).split()).upper()

        return s.map(one)

    return F.pandas_udf(key, StringType())(F.col(c) if isinstance(c, str) else c)
