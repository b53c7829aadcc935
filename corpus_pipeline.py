"""A training corpus from raw documents: filtered, deduplicated, decontaminated, redacted, encoded.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which `run` writes as
Parquet and reads again as the next stage's `docs`.  All but the last return the columns
of their input.  A null text counts as an empty one: it is neither toxic nor changed, and
has no tokens.  Repeated rows, and all empty texts, are copies, of which one stays.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm.bpe import token_ids
from postlake.llm.decontamination import benchmark_hits, without_spans
from postlake.llm.near_duplicates import without_near_duplicates
from postlake.llm.personal_data import without_personal_data
from postlake.llm.tokenizer_files import tokenizer_file
from postlake.llm.toxicity import toxicity, train
from postlake.llm.words import read_table, unused_name, written

TOKENIZER = "byte_bpe_50k.json"


def _counted(docs: DataFrame) -> DataFrame:
    """Documents whose texts have changed, with their number of characters brought up to date."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that aren't more likely toxic than not."""
    model = train(docs, read_table(spark, data_dir, "labels"))
    return docs.where(toxicity(F.col("text"), model)["score"] < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of exact and near copies."""
    return without_near_duplicates(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the passages they share with the benchmark."""
    hits = unused_name(docs, "hits")
    found = benchmark_hits(docs, read_table(spark, data_dir, "benchmark"), into=hits)
    return _counted(found.withColumn("text", without_spans(F.col("text"), F.col(hits)["spans"])).drop(hits))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return _counted(without_personal_data(docs))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives the text again."""
    found = docs.select("doc_id", "lang", "source", token_ids(F.col("text"), tokenizer_file(TOKENIZER)).alias("found"))
    return found.select("doc_id", "lang", "source", "found.token_ids", F.size("found.token_ids").alias("n_tokens"), "found.restored")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", cut_benchmark_passages),
    ("personal data", redact_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to `documents`."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
