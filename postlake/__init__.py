"""postlake: ingest and analyse streams of social-media posts with Spark.

Raw feed records (JSON envelopes from a topic or landing files) are validated,
enriched into flat post rows, kept as versions in a Parquet posts table and
read back as one current row per post id.  Every step is a built-in Spark
DataFrame expression, so the same code runs in batch jobs and in Structured
Streaming micro-batches.

Layout:
    schemas      declared Spark schemas of every shape a post passes through
    functions    Column -> Column expressions (hashtags, times, boxes, ids)
    sources      readers for the feed, landing files and legacy exports
    operators    DataFrame -> DataFrame building blocks (parse, enrich, upsert)
    plans        complete jobs: one function per report or maintenance task
    streaming    Structured Streaming jobs over the same operators
"""

__all__ = ["schemas", "functions", "sources", "operators", "plans", "streaming"]
