"""Grouping spelling variants: each rare word points to a much more frequent word at one edit from it.

Words at one edit from each other share their first or their second half, so they are dealt to shards twice, by their first and by
their last letters.  A shard searches its words in a bidirectional index (see ``fm_index``) and reports, per word, the number of
near words and the most frequent one, never the pairs.  Letters that begin or end very many words get several shards: each holds
a part of the words and is asked for all of them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.llm.fm_index import LEFT, RIGHT, NearWords
from starhouse.llm.text_arrays import slices
from starhouse.sources.workspace import stage

LETTERS = "A-Za-zÀ-ÿ"
# Distinct words counted by a task before it passes them on.
COUNTED_WORDS = 200_000
WORDS_PER_SHARD = 25_000
NEAR = "word string, n_near long, near struct<rank: long, form: string>"


def count_words(documents: DataFrame, min_letters: int = 6) -> DataFrame:
    """``word`` and ``n``: how often each run of letters of at least ``min_letters`` occurs, with A-Z turned into a-z."""
    pattern = re.compile(f"[{LETTERS}]{{{min_letters},}}")

    def batch_of(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in slices(batches, "text"):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            # Lower case of bytes changes A-Z only.
            counts.update(pattern.findall(b"\n".join(text or b"" for text in texts).lower().decode()))
            if len(counts) > COUNTED_WORDS:
                yield batch_of(counts)
                counts = Counter()
        yield batch_of(counts)

    return documents.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _deal(vocabulary: DataFrame, letters: int, words_per_shard: int) -> DataFrame:
    """Words with the ``shard`` that searches for their near words, and whether it also holds them (``held``).

    Even shards hold words by their first ``letters`` letters, odd ones by their last.
    """
    shards = max(1, -(-vocabulary.count() // words_per_shard))
    ends = [F.struct(F.lit(0).alias("side"), F.substring("word", 1, letters).alias("letters")),
            F.struct(F.lit(1).alias("side"), F.expr(f"right(word, {letters})").alias("letters"))]
    dealt = vocabulary.select("word", "n", F.explode(F.array(*ends)).alias("end")).select("word", "n", "end.*")
    parts = F.ceil(F.count("*") / words_per_shard)
    crowded = dealt.groupBy("side", "letters").agg(parts.alias("parts")).where("parts > 1")
    dealt = dealt.join(crowded, ["side", "letters"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    return dealt.select(
        (F.pmod(F.xxhash64("letters") % shards + F.col("part"), F.lit(shards)) * 2 + F.col("side")).alias("shard"), "word", "n",
        (F.pmod(F.xxhash64("word"), "parts") == F.col("part")).alias("held"))


def _near_words(table: pa.Table) -> pa.Table:
    """Per word with near words in the shard, their number and the most frequent of them."""
    asking = table["word"].to_pylist()
    held = sorted(zip(*table.filter(table["held"]).select(["word", "n"]).to_pydict().values()))
    words = [word for word, _ in held]
    search = NearWords([word.encode("latin-1") for word in words], [word.encode("latin-1") for word in asking])
    queries, found = search.pairs(RIGHT if table["shard"][0].as_py() % 2 else LEFT)
    # Frequent words first, then by alphabet.
    by_rank = np.argsort(-np.array([n for _, n in held], dtype=np.int64), kind="stable")
    rank = np.empty(len(held), dtype=np.int64)
    rank[by_rank] = np.arange(len(held))
    begins = np.flatnonzero(np.diff(queries, prepend=-1))
    best = by_rank[np.minimum.reduceat(rank[found], begins)] if len(begins) else begins
    near = pa.StructArray.from_arrays(
        [pa.array([-held[word][1] for word in best], pa.int64()), pa.array([words[word] for word in best], pa.string())], ["rank", "form"])
    return pa.table({"word": pa.array([asking[query] for query in queries[begins]], pa.string()),
                     "n_near": np.diff(np.append(begins, len(queries))), "near": near})


def _follow(forms: DataFrame, work_dir: str) -> DataFrame:
    """``word`` and ``root`` of all words with a form: each round doubles the steps taken, until no root has a form."""
    roots, rounds = forms.where("form is not null").select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), 0
    while True:
        roots = stage(roots, f"{work_dir}/roots-{rounds}")
        if roots.where("moved").isEmpty():
            return roots.drop("moved")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        rounds += 1


def group_spelling_variants(documents: DataFrame, work_dir: str, min_letters: int = 6, min_count: int = 5, times_as_frequent: int = 5,
                            words_per_shard: int = WORDS_PER_SHARD) -> DataFrame:
    """Spelling variants among the words of all texts.

    Words are runs of at least ``min_letters`` letters (A-Z, a-z and U+00C0 to U+00FF), with A-Z turned into a-z, that occur at least
    ``min_count`` times.  Two words are near if one inserted, deleted or replaced letter turns one into the other.
    A word's ``form`` is its most frequent near word (of equals, the first by code points) if that is at least
    ``times_as_frequent`` times as frequent, else null.

    Returns ``word``, ``form``, ``root`` (the end of the chain of forms, the word itself without one), ``n`` (occurrences), ``n_near``
    (near words) and ``form_n`` (occurrences of the form).  Null and empty texts hold no words; repeated rows count as
    often as they occur; other columns are ignored.
    """
    vocabulary = stage(count_words(documents, min_letters).where(F.col("n") >= min_count), f"{work_dir}/vocabulary")
    near = _deal(vocabulary, min_letters // 2, words_per_shard).groupBy("shard").applyInArrow(_near_words, NEAR)
    both = vocabulary.unionByName(near, allowMissingColumns=True).groupBy("word").agg(
        F.max("n").alias("n"), F.coalesce(F.sum("n_near"), F.lit(0)).alias("n_near"), F.min("near").alias("near"))
    is_form = -F.col("near.rank") >= times_as_frequent * F.col("n")
    forms = stage(both.select("word", "n", "n_near", F.when(is_form, F.col("near.form")).alias("form"),
                              F.when(is_form, -F.col("near.rank")).alias("form_n")), f"{work_dir}/forms")
    return forms.join(_follow(forms, work_dir), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
