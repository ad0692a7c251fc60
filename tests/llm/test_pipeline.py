"""Stages of the corpus pipeline on documents with missing and repeated ids."""

from collections import Counter

import corpus_pipeline
from heliocast.llm.mixing import mix_sources
from heliocast.session import scratch_path

SCHEMA = "doc_id long, text string, source string"


def text(name, n=12):
    return " ".join(f"{name}{i}" for i in range(n))


def test_near_duplicates_are_dropped_by_row(spark):
    rows = [(1, text("a"), "s"), (2, text("a"), "s"), (2, text("b"), "s"), (3, text("c"), "s"), (3, text("c"), "s"),
            (None, text("c"), "s"), (None, text("d"), "s"), (None, text("d"), "s")]
    got = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert Counter(map(tuple, got)) == Counter([rows[0], rows[2], rows[3], rows[6]])


def test_mixing_a_single_source_returns_its_rows(spark):
    rows = [(None, text("a"), "s"), (None, text("b"), "s"), (7, text("c"), "s"), (7, text("c"), "s"), (7, text("d"), "s")]
    got = corpus_pipeline.mix(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert Counter(map(tuple, got)) == Counter(rows)


def test_short_benchmark_answers_alone_drop_no_document(spark):
    folder = scratch_path(spark, "benchmark_test")
    spark.createDataFrame([("q", text("a")), ("yes", "yes"), ("short", text("b", 6))],
                          "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    rows = [(1, "oh " + text("a") + " end", "s"), (2, "oh yes", "s"), (3, text("b", 6) + " yes", "s"), (4, None, "s")]
    got = corpus_pipeline.drop_contaminated(spark, spark.createDataFrame(rows, SCHEMA), folder).collect()
    assert Counter(map(tuple, got)) == Counter([rows[1], rows[3]])


def test_search_for_leaks_passes_on_keys_alone(spark):
    folder = scratch_path(spark, "leaks_test")
    spark.createDataFrame([("q", text("a"))], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    rows = [(1, text("a"), "s"), (1, text("b"), "s"), (None, text("a"), "s"), (None, None, None), (None, None, None)]
    usual = spark.conf.get(corpus_pipeline.BATCH_BYTES)
    clean = corpus_pipeline.drop_contaminated(spark, spark.createDataFrame(rows, SCHEMA), folder)
    assert "MapInArrow" not in clean._jdf.queryExecution().executedPlan().toString()
    assert Counter(map(tuple, clean.collect())) == Counter([rows[1], rows[3], rows[4]])
    assert spark.conf.get(corpus_pipeline.BATCH_BYTES) == usual


def test_mixing_moves_no_texts(spark):
    folder = scratch_path(spark, "mixed_test")
    rows = [(i, text(f"w{i}_", 1 + i % 40), "abc"[i % 3]) for i in range(600)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(folder)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "4000")  # less than a row per document takes
    try:
        docs = spark.read.parquet(folder)
        mixed = corpus_pipeline.mix(spark, docs, "")
        plan = mixed._jdf.queryExecution().executedPlan().toString()
        got = Counter(map(tuple, mixed.collect()))
        copies = {r["doc_id"]: r["copies"] for r in mix_sources(docs).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "Exchange hashpartitioning" not in plan
    assert got == Counter({row: copies[row[0]] for row in rows if copies[row[0]]})
