"""Every operator and pipeline stage on empty tables, null columns and clashing column names. All rows are made up."""

import os

import pytest

import corpus_pipeline
from postlake.llm import bpe, chat, decontamination, licenses, near_duplicates, personal_data, quality, quality_rules, sharding, token_counts, toxicity

JOBS = [
    toxicity.document_toxicity,
    bpe.document_encoding,
    sharding.document_shards,
    licenses.document_licenses,
    token_counts.document_token_counts,
    near_duplicates.document_near_duplicates,
    quality.document_quality,
    quality_rules.document_quality_scores,
    personal_data.document_personal_data,
    decontamination.document_contamination,
    corpus_pipeline.run,
]
# Names that the operators use for columns of their own.
CLASHING = ["node", "root", "place", "size", "shard", "chunk", "spans", "start", "hits", "toxic", "word", "n", "host", "licenses", "row_key", "label", "pivot", "found", "_key", "_hits", "_node", "_number", "number", "_row_key", "_spans", "all_spans", "document", "measured", "good", "score"]
DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars int, " + ", ".join(f"{c} string" for c in CLASHING)
OTHERS = {
    "labels": "doc_id bigint, quality int, toxic int, text string",
    "benchmark": "item_id string, text string, doc_id bigint",
}


@pytest.mark.parametrize("job", JOBS, ids=lambda f: f.__name__)
def test_empty_tables_give_empty_results(spark, data_dir, job):
    folder = data_dir(documents=([], DOCUMENTS), **{name: ([], schema) for name, schema in OTHERS.items()})
    assert job(spark, folder).collect() == []


@pytest.mark.parametrize("job", JOBS, ids=lambda f: f.__name__)
def test_nulls_and_repeated_rows_stay(spark, data_dir, job):
    text = " ".join(f"word{i}" for i in range(70))
    width = len(CLASHING)
    rows = [(None,) * (5 + width)] * 2 + [(1, text, None, None, None, *["x"] * width)] * 2 + [(2, None, "en", "s", 0, *[None] * width), (None, text, "en", "s", 0, *[None] * width)]
    labels = [(None, None, None, None), (1, 1, 1, "t"), (2, 0, 0, None)]
    folder = data_dir(documents=(rows, DOCUMENTS), labels=(labels, OTHERS["labels"]), benchmark=([(None, None, None), ("q", "word1 word2", 1)], OTHERS["benchmark"]))
    n = len(job(spark, folder).collect())
    assert n <= 2 if job is corpus_pipeline.run else n == len(rows)


def test_conversations_without_rows(spark):
    turns = spark.createDataFrame([], "conv_id int, turn int, role string, text string")
    assert chat.conversation_digests(chat.format_conversations(turns)).collect() == []


def test_pipeline_keeps_clean_documents_and_columns(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, sf_small).columns == columns, name
    rows = corpus_pipeline.run(spark, sf_small).collect()
    assert before * 0.5 < len(rows) <= before and all(r["restored"] for r in rows)


def test_columns_of_any_name_pass_through_the_stages(spark, data_dir):
    rows = [(i, " ".join(f"{w}{chr(97 + i)}" for w in ("plain", "words", "only", "here", "stand", "today")), "en", "s", 41, *[f"{c} {i}" for c in CLASHING]) for i in range(3)]
    folder = data_dir(labels=([], OTHERS["labels"]), benchmark=([("q", "none of that", 1)], OTHERS["benchmark"]))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, spark.createDataFrame(rows, DOCUMENTS), folder)
        assert sorted((r[0], r[1], *r[5:]) for r in kept.collect()) == [(r[0], r[1], *r[5:]) for r in rows], name


def test_pipeline_on_the_odd_tables(spark, odd_dir):
    if not os.path.exists(f"{odd_dir}/documents.parquet"):
        pytest.skip("no odd documents")
    assert corpus_pipeline.run(spark, odd_dir).count() > 0
