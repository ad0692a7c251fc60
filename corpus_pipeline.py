"""From raw documents to token records: the cleaning pipeline of a training corpus."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliocast.llm.decontamination import benchmark_hits
from heliocast.llm.mixing import mix_sources
from heliocast.llm.near_duplicates import near_duplicates
from heliocast.llm.token_records import write_token_records
from heliocast.llm.toxicity import learn_toxicity, toxicity_scores
from heliocast.session import BATCH_BYTES, materialize, scratch_path, setting, settle

TOXIC = 0.7  # documents with this score or more are rejected
LEAKED_WORDS = 5  # fewer words shared with a benchmark, such as a one-word answer, prove nothing


def numbered(docs: DataFrame) -> DataFrame:
    """Every document as ``row`` with a ``key`` of its own, as ids may be missing or repeated.

    The key is the place of the row in the files that ``docs`` reads, so it is the same in every
    read. Only documents that don't come straight from files are written out first.
    """
    place = F.struct("_metadata.file_path", "_metadata.row_index")
    try:
        placed = docs.select(F.struct("*").alias("row"), place.alias("place"))
    except AnalysisException:
        return numbered(materialize(docs, "documents"))
    paths = sorted(r[0] for r in placed.select("place.file_path").distinct().collect())
    files = docs.sparkSession.createDataFrame(list(enumerate(paths)), "number long, file_path string")
    return placed.join(F.broadcast(files), F.col("place.file_path") == F.col("file_path")).select(
        "row", (F.shiftleft("number", 40) + F.col("place.row_index")).alias("key"))


def without(rows: DataFrame, dropped: Callable[[], DataFrame], name: str) -> DataFrame:
    """The documents of ``numbered`` rows whose keys aren't in the table that ``dropped`` builds.

    Only the keys are written out before, so no other column passes through the search for them.
    Texts reach the Python workers in small batches meanwhile, as several copies of a batch are
    in memory at once.
    """
    spark = rows.sparkSession
    with setting(spark, BATCH_BYTES, "4m"):
        keys = settle(spark, dropped, name)
    return rows.join(keys, "key", "left_anti").select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the limit, learned from the ``labels`` table."""
    model = learn_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    rows = numbered(docs)
    return without(rows, lambda: toxicity_scores(rows, model, id_col="key", text_col="row.text").where(
        F.col("score") >= TOXIC).select("key"), "toxic")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest id, NULL last."""
    rows = numbered(docs)

    def copies() -> DataFrame:
        groups = near_duplicates(rows, id_col="key", text_col="row.text").select("key", "component_id")
        ids = rows.select("key", F.col("row.doc_id").alias("id"))
        members = materialize(groups.join(ids, "key"), "members")
        first = members.groupBy("component_id").agg(
            F.count(F.lit(1)).alias("n"),
            F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "key")).alias("first")).where("n > 1")
        return members.join(first, "component_id").where("key <> first.key").select("key")

    return without(rows, copies, "copies")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the ``benchmark`` table."""
    rows, items = numbered(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return without(rows, lambda: benchmark_hits(rows, items, id_col="key", text_col="row.text").where(
        F.size("words") >= LEAKED_WORDS).select("key"), "contaminated")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    rows = numbered(docs).select("key", "row", *[F.col(f"row.{c}").alias(c) for c in ("doc_id", "text", "source")])
    return mix_sources(rows, keep=["row"], key_col="key").where("copies > 0").select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("copy")).select("row.*")


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The index of the token records that all documents are written to."""
    return write_token_records(docs, scratch_path(spark, "token_records"),
                               os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix),
    ("token records", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each written out and read by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"stage_{i}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
