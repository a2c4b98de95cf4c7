"""Text as people mean it: accents, blanks and case that look alike become alike."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# White space of every script, not only ASCII.
_BLANKS = r"(?U)\s+"


@F.pandas_udf(StringType())
def composed(text: pd.Series) -> pd.Series:
    """Letters followed by separate accents as single accented letters (Unicode NFC), which Spark has no function for."""
    return text.str.normalize("NFC")


def single_spaced(text: Column) -> Column:
    """Without white space at both ends, inner runs of it as one blank; NULL if nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(text, _BLANKS, " ")), F.lit(""))


def comparable(text: Column) -> Column:
    """A form that is equal for texts differing only in case, white space or how accents are stored."""
    return composed(single_spaced(F.lower(text)))
