"""Plain files that feed the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise import schemas as S


def read_ticker_list(spark: SparkSession, path: str) -> DataFrame:
    """Symbols of a UTF-8 CSV file with the header ``Ticker``, text unchanged.

    Fields may be quoted, with quotes inside doubled, and hold commas, backslashes and
    line breaks. ``NA``, ``null`` and ``007`` are symbols like any other; spaces around a
    symbol stay. Empty fields, quoted or not, are left out; repeats stay. Where lines end
    in CR LF, a CR LF inside a symbol is read as LF.
    """
    rows = (spark.read.schema(S.SYMBOL_LIST).option("header", True).option("encoding", "UTF-8")
            .option("multiLine", True).option("quote", '"').option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return rows.where(F.col("Ticker") != "")
