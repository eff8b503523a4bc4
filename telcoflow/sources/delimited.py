"""Headerless delimited text, bound to a declared layout by position.

The format is the plain text layout of the feeds: no header and no quoting;
an empty field is ``''``; ``\\N`` and missing trailing fields are NULL;
surplus fields are ignored.  Spark's CSV reader turns empty fields into NULL,
so lines are read as text and split, which keeps the two apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NULL_TOKEN = "\\N"


def _fields(value: Column, columns: list[str], sep: str) -> list[Column]:
    parts = F.split(value, "\\Q" + sep + "\\E", -1)
    out = []
    for i, name in enumerate(columns):
        v = F.get(parts, i)
        out.append(F.when(v != NULL_TOKEN, v).alias(name))
    return out


def read_delimited(spark: SparkSession, path: str | list[str], columns: list[str], sep: str = "|") -> DataFrame:
    """Read delimited text into string columns by position."""
    lines = spark.read.text(path)
    return lines.select(*_fields(F.col("value"), columns, sep))


def number_lines(lines: DataFrame, in_parts: bool = False) -> DataFrame:
    """Add ``filename`` and its 1-based ``line`` position to rows read by ``spark.read.text``.

    The input must come straight from a file scan with ``_file_name``,
    ``_block`` (the split's start offset) and ``_row`` (a monotonically
    increasing id taken at the scan).  Rows of one split are read in order by
    one task, so their ids are consecutive; the position is the row's offset
    inside its split plus the rows of the earlier splits of the same file.
    Only the per-split counts are shuffled, never the lines themselves, so a
    very large file does not end up in a single task.

    With ``in_parts`` the files are the parts of one text, as Spark writes it, and
    lines are numbered through all of them in order of the files' names.
    """
    splits = lines.groupBy("_file_name", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")
    )
    text = Window.orderBy("_file_name", "_block") if in_parts else Window.partitionBy("_file_name").orderBy("_block")
    earlier = text.rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    numbered = lines.join(splits, ["_file_name", "_block"], "inner")
    return numbered.withColumn("line", (F.col("_row") - F.col("_first") + F.col("_before") + 1).cast("bigint")).drop(
        "_n", "_first", "_before"
    )


def read_batch(spark: SparkSession, path: str | list[str], columns: list[str], sep: str = "|", in_parts: bool = False) -> DataFrame:
    """Read a file, folder or glob as one batch, with ``filename`` (no folder) and ``line`` per row.

    With ``in_parts`` the files are parts of one text, and ``line`` counts through all of them.
    """
    lines = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_name").alias("_file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    )
    numbered = number_lines(lines, in_parts)
    return numbered.select(
        F.col("_file_name").alias("filename"), "line", *_fields(F.col("value"), columns, sep)
    )


def read_feed_files(spark: SparkSession, path: str | list[str], columns: list[str], sep: str = "|") -> DataFrame:
    """Delimited feed files as a feed table: the declared fields, then ``file_name`` and ``line_no``."""
    rows = read_batch(spark, path, columns, sep)
    return rows.select(*columns, F.col("filename").alias("file_name"), F.col("line").alias("line_no"))


def write_delimited(df: DataFrame, path: str, sep: str = "~") -> None:
    """Write rows as headerless delimited text: NULL as ``\\N``, blanks as empty fields.

    Values are neither trimmed nor quoted, so a value that holds the separator
    or a line break cannot be read back by position.  Writing to an existing
    path fails and leaves it intact.
    """
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit(NULL_TOKEN)) for c in df.columns])
    df.select(line.alias("value")).write.mode("errorifexists").text(path)
