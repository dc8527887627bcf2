"""Text folders: trajectory lines and saved pick lists.

Lines are written with ``\\n`` as the only separator and read back the same
way, so a value holding a lone CR survives a round trip. Blank lines are
kept. Output folders must not exist yet: every write fails rather than
overwrite.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemask.functions.text import first_tab_field, format_items
from tracemask.operators.ordering import number_rows

LINE_SEP = "\n"


def scan_lines(spark: SparkSession, path: str, folders: Sequence[str] = ()) -> DataFrame:
    """Every line of every file under ``path`` and its subfolders, blank ones
    included: ``value``.

    ``folders`` names the keys of partition folders such as ``batch=007`` to
    return as columns before it, always as strings; a file outside such a
    folder gets null.
    """
    lines = spark.read.option("lineSep", LINE_SEP).option("recursiveFileLookup", "true").text(path)
    return lines.select(*[_folder_value(key).alias(key) for key in folders], "value")


def scan_input_folder(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the files in a folder and in its plain subfolders, as
    stored, blank ones included: ``folder, value``.

    ``folder`` is the subfolder's name as text, or ``''`` for files directly in
    the folder; deeper subfolders are named by their path, such as ``a/b``.
    """
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    root = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(place).toString()
    scheme = r"^[A-Za-z][A-Za-z0-9+.-]*:/*"
    file = F.regexp_replace(F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))), scheme, "")
    below = F.substring(file, len(re.sub(scheme, "", root)) + 2, 1 << 30)
    lines = spark.read.option("lineSep", LINE_SEP).option("recursiveFileLookup", "true").text(path)
    return lines.select(F.regexp_extract(below, "^(.*)/[^/]*$", 1).alias("folder"), "value")


def _folder_value(key: str) -> Column:
    # Once for the file's address, once for the characters escaped in folder names.
    found = F.regexp_extract(F.col("_metadata.file_path"), f"/{key}=([^/]*)/", 1)
    plain = found
    for _ in range(2):
        plain = F.url_decode(F.replace(plain, F.lit("+"), F.lit("%2B")))
    return F.when((found != "") & (plain != "__HIVE_DEFAULT_PARTITION__"), plain)


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Raise ``FileExistsError`` if one of ``paths`` exists already."""
    for path in paths:
        place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        if place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place):
            raise FileExistsError(f"output exists already: {path}")


def write_lines(df: DataFrame, path: str, value: str = "value",
                partition_by: list[str] | None = None) -> None:
    """Write one text line per row (``value`` as is); fail if ``path`` exists."""
    cols = [F.col(value).alias("value")] + [F.col(c) for c in (partition_by or [])]
    writer = df.select(*cols).write.mode("errorifexists").option("lineSep", LINE_SEP)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def write_trajectories(df: DataFrame, path: str, items: str = "items") -> None:
    """Write each row's items joined with comma and space, one line per row;
    an empty or null array becomes a blank line."""
    write_lines(df.select(format_items(items).alias("value")), path)


def write_ordered_lines(df: DataFrame, path: str, order: str, value: str = "value") -> None:
    """Write lines in ``order``: part files follow the range-partitioned sort,
    so reading files by name and lines by position restores the order."""
    (df.orderBy(order).select(F.col(value).alias("value"))
     .write.mode("errorifexists").option("lineSep", LINE_SEP).text(path))


def write_suppressed_items(picks: DataFrame, path: str) -> None:
    """Write the picked items, one per line, in step order."""
    write_ordered_lines(picks.select("step", F.col("item").alias("value")), path, "step")


def read_ordered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a folder in file order: ``line_no`` from 1, ``value``.

    Each file is read whole, split into lines with their positions, and the
    files are taken in name order (part files are numbered).
    """
    files = (spark.read.option("wholetext", "true").text(path)
             .select(F.col("_metadata.file_name").alias("file"), F.col("value").alias("_text")))
    # A file ending in a separator yields one empty piece after it; drop that.
    last = F.size(F.split(F.col("_text"), LINE_SEP)) - 1
    lines = (files.select("file", "_text", F.posexplode(F.split("_text", LINE_SEP)).alias("pos", "value"))
             .where(~((F.col("pos") == last) & (F.col("value") == "") & F.col("_text").endswith(LINE_SEP)))
             .drop("_text"))
    numbered = number_rows(lines, [F.col("file").asc(), F.col("pos").asc()], "line_no")
    return numbered.select("line_no", "value")


def saved_items(lines: DataFrame, value: str = "value") -> DataFrame:
    """The item of each saved-list line: the text before the first TAB,
    stripped of white space; blank results are dropped. Adds ``item``."""
    return lines.withColumn("item", first_tab_field(value)).where(F.col("item") != "")


def read_suppressed_items(spark: SparkSession, path: str) -> DataFrame:
    """Distinct items of the saved lists in a text folder: ``item``.

    Lines may be plain items or ranked ``item<TAB>degree`` lines; a header
    line ``item<TAB>degree`` yields the item ``item`` like any other line.
    """
    return saved_items(scan_lines(spark, path)).select("item").distinct()
