"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept.  ``run`` writes every stage's result as a
table in the session's shared working folder, so a lost executor or a repeated read starts from there.

Stages set ``spark.sql.execution.arrow.maxBytesPerBatch`` of the session to ``BATCH_BYTES``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm import decontamination, jobs, near_duplicates, packing, personal_data, quality
from starhouse.llm.selection import select_ids
from starhouse.sources.tables import read_table
from starhouse.sources.workspace import new_run_dir, stage


# Texts sent to Python at once.  A task holds several copies of a batch, inside and outside the JVM.
BATCH_BYTES = 1 << 20

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(function: Stage) -> Stage:
    """Bound the batches of a stage.  The setting stays, as the stage's result is computed only when it is written."""
    @wraps(function)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
        return function(spark, docs, sf_dir)
    return run_stage


@in_small_batches
def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model, fitted on the rated ones, does not find good."""
    return quality.keep_good(docs, jobs.quality_model(spark, sf_dir), jobs.LEAST_TOP_PROBABILITY)


@in_small_batches
def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = near_duplicates.near_duplicate_groups(docs, new_run_dir(spark, "near-duplicates"))
    dropped = stage(groups.where("not kept").select("doc_id"), new_run_dir(spark, "dropped"))
    return select_ids(docs, dropped, keep=False)


@in_small_batches
def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    leaks = decontamination.find_passages(docs, read_table(spark, sf_dir, "benchmark"))
    return select_ids(docs, stage(leaks.select("doc_id"), new_run_dir(spark, "leaks")), keep=False)


@in_small_batches
def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data in the texts."""
    masked = personal_data.mask_personal_data(docs, personal_data.train_detector(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


@in_small_batches
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return packing.pack_documents(docs, jobs.tokenizer_definition(), new_run_dir(spark, "packing"))


STAGES = [("quality", keep_good), ("near duplicates", keep_distinct), ("decontamination", keep_clean),
          ("personal data", mask_private), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    run_dir = new_run_dir(spark, "pipeline")
    for number, (_, function) in enumerate(STAGES):
        docs = stage(function(spark, docs, sf_dir), f"{run_dir}/{number}")
    return docs
