"""JSON-lines files dropped in a landing folder.

A landing file is a batch of message values, one per line.  Its lines are
handled as rows `(file_name, line_no, value)`: from a table of lines, or
read from the folder itself as a file stream that picks up every new file
once (the set of processed files is kept in the stream's checkpoint).
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.functions import text

_BYTE_ORDER_MARK = "\ufeff"


def clean_lines(lines: DataFrame) -> DataFrame:
    """Remove what belongs to the file format: one trailing CR, and a BOM at the start of line 1.

    Adds `blank`: true for lines that are empty or only whitespace after cleaning.
    """
    no_cr = F.regexp_replace(F.col("value"), r"\r\z", "")
    cleaned = F.when(
        (F.col("line_no") == 1) & no_cr.startswith(_BYTE_ORDER_MARK), no_cr.substr(F.lit(2), F.length(no_cr))
    ).otherwise(no_cr)
    return lines.withColumn("value", cleaned).withColumn(
        "blank", (F.length("value") == 0) | text.is_blank(F.col("value"))
    )


def read_landing_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New `*.jsonl` files of `folder` (and its sub-folders) as a stream of lines.

    Each file is read whole and split on LF, so line numbers are exact; the
    name is the file's path relative to `folder`.  A final LF ends the last
    line rather than starting an empty one.
    """
    reader = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.jsonl")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Paths come back as URIs, where a plus sign stands for itself; the name is what follows the folder's own path.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    files = reader.load(folder).select(path.alias("path"), F.col("value").alias("content"))
    prefix = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "", folder.rstrip("/")) + "/"
    body = F.regexp_replace(F.col("content"), r"\n\z", "")
    return files.select(
        F.substring_index(F.col("path"), prefix, -1).alias("file_name"),
        F.posexplode(F.split(body, "\n", -1)).alias("pos", "value"),
    ).select("file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "value")
