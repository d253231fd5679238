"""Corpus jobs: each reads whole tables of a data folder, applies one operator and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm import (decontamination, frequent_lines, html_text, near_duplicates, packing, personal_data, quality,
                            repeated_bytes, repeated_words, vector_search, warc)
from starhouse.sources.tables import read_table
from starhouse.sources.workspace import new_run_dir

# Start of the made-up clock that orders captures of a table without capture times, one second per page id.
FIRST_CAPTURE = "2020-01-01T00:00:00Z"
# A document is kept when the probability of its highest grade reaches this.
LEAST_TOP_PROBABILITY = 0.5


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_main_text(read_table(spark, data_dir, "pages"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every web page and report each record as read back from the archives' merged index."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    clock = F.timestamp_seconds(F.unix_timestamp(F.lit(FIRST_CAPTURE).cast("timestamp")) + F.coalesce("page_id", F.lit(0)))
    index = warc.archive_pages(pages.withColumn("captured_at", clock), new_run_dir(spark, "archive"))
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")


def quality_model(spark: SparkSession, data_dir: str) -> quality.OrdinalModel:
    """The quality model fitted on the rated documents of a data folder."""
    grades = quality.grades_from_labels(read_table(spark, data_dir, "labels"))
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return quality.train_quality_model(documents, grades, n_grades=3)


def good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that the quality model keeps, with expected grade and probability of the highest grade."""
    documents = read_table(spark, data_dir, "documents")
    scored = quality.score_quality(documents, quality_model(spark, data_dir))
    return scored.where(F.col("top_probability") >= LEAST_TOP_PROBABILITY)


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    found = vector_search.nearest_neighbours(vectors, F.col("vec_id") % 50 == 0, new_run_dir(spark, "neighbours"))
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, each next to lexically similar ones."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_definition(), new_run_dir(spark, "packing"))


def tokenizer_definition(folder: str | None = None) -> str:
    """Definition of the word tokenizer in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


def leaked_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark passages, with the passages found."""
    return decontamination.find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents over two-word shingles."""
    documents = read_table(spark, data_dir, "documents")
    return near_duplicates.near_duplicate_groups(documents, new_run_dir(spark, "near-duplicates"), words_per_shingle=2)


def documents_without_repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents after removing runs of 13 words that an earlier document holds."""
    return repeated_words.remove_repeated_words(read_table(spark, data_dir, "documents"), new_run_dir(spark, "repeated-words"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    documents = read_table(spark, data_dir, "documents")
    return personal_data.find_personal_data(documents, personal_data.train_detector(documents))


def documents_without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents after removing 100-byte strings that occur earlier in the corpus."""
    return repeated_bytes.remove_repeated_bytes(read_table(spark, data_dir, "documents"), new_run_dir(spark, "repeated-bytes"))


def documents_without_frequent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents after dropping lines that at least ten documents hold, with a digest of the text that stays."""
    kept = frequent_lines.drop_frequent_lines(read_table(spark, data_dir, "documents"), new_run_dir(spark, "frequent-lines"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
