"""Place-name lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Trailing white space in the Unicode sense: spaces, tabs, no-break spaces.
TRAILING_WHITE = r"(?U)\s+\z"


def clean_names(lines: DataFrame) -> DataFrame:
    """``(line_no, value)`` to ``(line_no, name)``: trailing white space cut,
    everything else (leading space, case, Unicode form) unchanged."""
    return lines.select("line_no", F.regexp_replace(F.col("value"), TRAILING_WHITE, "").alias("name"))
