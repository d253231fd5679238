"""Near-duplicate documents by SuperMinHash signatures, banding, verification and connected components.

SuperMinHash gives every element of a set one rank per signature position, drawn along a
permutation of the positions, so signatures vary less than with independent hashes.  Ranks grow
from step to step of the permutation, so the steps stop once every position holds a smaller one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.llm.components import component_roots
from starhouse.llm.selection import select_ids
from starhouse.llm.text_arrays import RunHashes, Words, mix, slices
from starhouse.sources.workspace import stage

# Text signed at once; its shingles take up to a hundred times the memory.
SIGNED_BYTES = 1 << 19
POSITIONS = 256
BANDS, BAND_ROWS = 42, 6
# Each document is first compared with this many leaders, those of most of its bands.
FIRST_PARTNERS = 8


def shingle_sets(texts: pa.Array, words_per_shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ascending and end to end, and where each text's start (one more than texts).

    Shingles are runs of words after A-Z became a-z.  A text with fewer words is one shingle; one without words has none.
    """
    words = Words(texts, lower=True)
    runs = RunHashes(words.hashes())
    starts = np.flatnonzero(words.inside(words_per_shingle))
    counts = np.diff(words.first)
    short = np.flatnonzero((counts > 0) & (counts < words_per_shingle))
    hashes = np.concatenate([runs.of(starts, starts + words_per_shingle), runs.of(words.first[short], words.first[short + 1])])
    owner = np.concatenate([words.text[starts], short])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def super_min_hash(elements: np.ndarray, first: np.ndarray, positions: int = POSITIONS) -> np.ndarray:
    """Signature of each set; the sets' elements stand end to end and set ``i`` starts at ``first[i]``."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    signature = np.full((len(first) - 1, positions), np.iinfo(np.uint64).max)
    flat = signature.reshape(-1)
    swaps: list[np.ndarray] = []
    for step in range(positions):
        if not len(elements):
            break
        draw = mix(elements + np.uint64((step + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
        chosen = step + (draw & np.uint64(0xFFFFFFFF)).astype(np.int64) % (positions - step)
        # The element's permutation after earlier swaps: follow the chosen place back to what stands there.
        place = chosen.copy()
        for earlier in range(step - 1, -1, -1):
            place[place == swaps[earlier]] = earlier
        swaps.append(chosen)
        np.minimum.at(flat, owner * positions + place, (draw >> np.uint64(32)) + np.uint64(step << 32))
        open_sets = signature.max(axis=1) >= np.uint64((step + 1) << 32)
        going = open_sets[owner]
        if not going.all():
            elements, owner, swaps = elements[going], owner[going], [s[going] for s in swaps]
    return signature


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One key per band; equal keys mean equal signature values in the same band."""
    parts = signature[:, : BANDS * BAND_ROWS].reshape(len(signature), BANDS, BAND_ROWS)
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(signature), 1))
    for row in range(BAND_ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, row])
    return keys


def sketches(signature: np.ndarray) -> np.ndarray:
    """Two bits of each signature value, packed into 64-bit integers."""
    bits = (signature & np.uint64(3)).reshape(len(signature), POSITIONS // 32, 32)
    return (bits << np.arange(0, 64, 2, dtype=np.uint64)).sum(axis=2, dtype=np.uint64)


def _may_be_similar(least_percent: int) -> Column:
    """Whether documents a and b have set sizes and sketches that allow for the similarity asked for.

    The smaller set has at least that share of the larger one's size.
    Two values differ in their two bits with probability 3/4 (1 - similarity); the limit lies six standard
    deviations above what that gives at the least similarity.
    """
    share = 0.75 * (1 - least_percent / 100)
    limit = POSITIONS * share + 6 * (POSITIONS * share * (1 - share)) ** 0.5
    words = [f"sketch_a[{i}] ^ sketch_b[{i}]" for i in range(POSITIONS // 32)]
    differing = F.expr(" + ".join(f"bit_count((({w}) | shiftright({w}, 1)) & 6148914691236517205L)" for w in words))
    return (100 * F.least("size_a", "size_b") >= least_percent * F.greatest("size_a", "size_b")) & (differing <= int(limit))


def _signatures(documents: DataFrame, words_per_shingle: int) -> DataFrame:
    """Per document the size of its shingle set, two checksums of the set, its band keys and its sketch."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SIGNED_BYTES):
            elements, first = shingle_sets(batch.column("text"), words_per_shingle)
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(elements + np.uint64(seed)), dtype=np.uint64)]) for seed in (7, 11)]
            signature = super_min_hash(elements, first)
            lists = [pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1, dtype=np.int32) * part.shape[1]),
                                              pa.array(part.view(np.int64).reshape(-1)))
                     for part in (band_keys(signature), sketches(signature))]
            sizes = np.diff(first)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), *(pa.array((s[first[1:]] - s[first[:-1]]).view(np.int64)) for s in sums),
                 *lists], ["doc_id", "n_shingles", "sum1", "sum2", "bands", "sketch"])

    return documents.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n_shingles long, sum1 long, sum2 long, bands array<long>, sketch array<long>")


def _full_sets(documents: DataFrame, ids: DataFrame, words_per_shingle: int) -> DataFrame:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SIGNED_BYTES):
            elements, first = shingle_sets(batch.column("text"), words_per_shingle)
            lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(elements.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "elements"])

    return select_ids(documents.select("doc_id", "text"), ids).mapInArrow(sets, "doc_id long, elements array<long>")


def _are_similar(least_percent: int) -> Column:
    """Whether the full sets of documents a and b are similar enough."""
    common = F.size(F.array_intersect("elements_a", "elements_b"))
    return (100 + least_percent) * common >= least_percent * (F.size("elements_a") + F.size("elements_b"))


class _Families:
    """Documents that share a band with the same leader but are not all in one group yet.

    Two documents have in common at most the smaller of their numbers of usual elements, those that most of the family
    holds, plus the unusual elements they share.  So only pairs for which that sum is large enough are compared,
    and a document that differs from all others is compared with none of them.
    """

    def __init__(self, members: DataFrame, sets: DataFrame, sketch: DataFrame, least_percent: int, work_dir: str):
        """``members(family, doc_id)`` and the full ``sets(doc_id, elements)`` must be stored tables."""
        self.least_percent = least_percent
        held = members.join(sets, "doc_id").select("family", "doc_id", "elements")
        sizes = members.groupBy("family").agg(F.count("*").alias("members"))
        counts = held.select("family", F.explode("elements").alias("element")).groupBy("family", "element").agg(F.count("*").alias("n"))
        usual = counts.join(sizes, "family").where("2 * n > members").groupBy("family").agg(F.collect_list("element").alias("usual"))
        none = F.array().cast("array<long>")
        described = held.join(usual, "family", "left").withColumn("rest", F.array_except("elements", F.coalesce("usual", none))).select(
            "family", "doc_id", (F.size("elements") - F.size("rest")).alias("inside"), "rest")
        self.members = stage(described.join(sketch, "doc_id"), f"{work_dir}/families")

    def _with_roots(self, roots: DataFrame) -> DataFrame:
        return self.members.join(roots.toDF("doc_id", "root"), "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))

    def with_most_usual(self, roots: DataFrame) -> DataFrame:
        """Pairs of each document with the most usual one of its family, if that is in another group."""
        placed = self._with_roots(roots).select("family", "doc_id", "root", "size", "sketch", "inside")
        centre = placed.groupBy("family").agg(F.max_by(
            F.struct(*(F.col(name).alias(f"{name}_b") for name in ("doc_id", "root", "size", "sketch"))),
            F.struct(F.col("inside") / F.col("size"), "doc_id")).alias("centre")).select("family", "centre.*")
        pairs = placed.withColumnsRenamed({name: f"{name}_a" for name in ("doc_id", "root", "size", "sketch")}).join(centre, "family")
        return self._pairs(pairs.where(F.expr("root_a != root_b") & _may_be_similar(self.least_percent)))

    def possible(self, roots: DataFrame) -> DataFrame:
        """All pairs in different groups that have enough in common for the similarity asked for, or may have."""
        placed = self._with_roots(roots)
        # Every such pair has a document outside the family's main group.
        main = placed.groupBy("family").agg(F.mode("root").alias("main"))
        placed = placed.join(main, "family")
        names = ("family", "doc_id", "root", "size", "inside", "sketch")
        one, other = placed.where("root != main").toDF(*(f"{c}_a" for c in placed.columns)), placed.toDF(*(f"{c}_b" for c in placed.columns))
        apart = F.expr("family_a = family_b and root_a != root_b") & _may_be_similar(self.least_percent)
        needed = F.expr(f"{self.least_percent} * (size_a + size_b)")
        common = F.least("inside_a", "inside_b")
        usual = one.select(*(f"{c}_a" for c in names)).join(
            other.select(*(f"{c}_b" for c in names)), apart & ((100 + self.least_percent) * common >= needed))
        rare = [side.withColumn(f"element_{end}", F.explode(f"rest_{end}")).select(*(f"{c}_{end}" for c in names), f"element_{end}")
                for side, end in ((one, "a"), (other, "b"))]
        shared = rare[0].join(rare[1], apart & F.expr("element_a = element_b")).groupBy("family_a", "doc_id_a", "doc_id_b").agg(
            F.count("*").alias("shared"), F.first(common).alias("common"), F.first(needed).alias("needed"))
        shared = shared.where((100 + self.least_percent) * (F.col("common") + F.col("shared")) >= F.col("needed"))
        return self._pairs(usual).unionByName(self._pairs(shared)).distinct()

    def _pairs(self, pairs: DataFrame) -> DataFrame:
        return pairs.select(F.least("doc_id_a", "doc_id_b").alias("a"), F.greatest("doc_id_a", "doc_id_b").alias("b")).distinct()


def _join_groups(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``node`` and ``root`` of every document that is not a root itself, after further ``links``."""
    for end in "ab":
        links = links.join(roots.toDF(end, "root"), end, "left").withColumn(end, F.coalesce("root", end)).drop("root")
    # Groups found first stand for their documents, so only groups that a later link joins are searched again.
    merged = component_roots(links)
    return roots.join(merged.toDF("root", "merged"), "root", "left").select(
        "node", F.coalesce("merged", "root").alias("root")).unionByName(merged)


def near_duplicate_groups(documents: DataFrame, work_dir: str, words_per_shingle: int = 5, least_percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``least_percent`` per cent.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (smallest ``doc_id`` reachable over links) and ``kept``
    (whether the document is that smallest one).  Documents without words (null and empty texts too) link with
    nothing.  Other columns are ignored.

    Documents with equal sets stand for each other.  Each band key has a leader, the same one in most bands of a
    large group.  Comparing documents with a few leaders first joins nearly all of such a group.  Documents that share a band
    and are still in different groups are then compared as far as they can be similar (see ``_Families``).  Set sizes and
    sketches rule out dissimilar pairs before their full sets are read.
    """
    signed = stage(_signatures(documents, words_per_shingle), f"{work_dir}/signatures")
    same = ["n_shingles", "sum1", "sum2"]
    classes = signed.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("class_id"))
    members = stage(signed.select("doc_id", *same).join(classes, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("class_id", "doc_id").alias("class_id")), f"{work_dir}/members")
    firsts = members.where("doc_id = class_id and n_shingles > 0").select("doc_id")
    banded = signed.join(firsts, "doc_id", "left_semi").select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(
        F.min_by("doc_id", F.xxhash64("doc_id")).alias("leader"), F.count("*").alias("n")).where("n > 1")
    banded = stage(banded.join(shared.drop("n"), "band"), f"{work_dir}/shared")
    sketch = signed.select("doc_id", F.col("n_shingles").alias("size"), "sketch")

    def confirmed(pairs: DataFrame, label: str) -> DataFrame:
        pairs = stage(pairs, f"{work_dir}/{label}-pairs")
        ids = stage(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), f"{work_dir}/{label}-ids")
        sets = stage(_full_sets(documents, ids, words_per_shingle), f"{work_dir}/{label}-sets")
        both = pairs.join(sets.select(F.col("doc_id").alias("b"), F.col("elements").alias("elements_b")), "b").join(
            sets.select(F.col("doc_id").alias("a"), F.col("elements").alias("elements_a")), "a")
        return stage(both.where(_are_similar(least_percent)).select("a", "b"), f"{work_dir}/{label}-links")

    # At most one leader per band, so these lists are short.
    followed = banded.where("leader != doc_id").groupBy("doc_id", "leader").agg(F.count("*").alias("n")).groupBy("doc_id").agg(
        F.slice(F.sort_array(F.collect_list(F.struct("n", "leader")), asc=False), 1, FIRST_PARTNERS).leader.alias("leaders"))
    led = followed.select("doc_id", F.explode("leaders").alias("leader")).select(
        F.least("leader", "doc_id").alias("a"), F.greatest("leader", "doc_id").alias("b")).distinct()
    led = led.join(sketch.toDF("a", "size_a", "sketch_a"), "a").join(sketch.toDF("b", "size_b", "sketch_b"), "b")
    links = confirmed(led.where(_may_be_similar(least_percent)).select("a", "b"), "led")

    roots = component_roots(links)
    placed = banded.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))
    split = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("band")
    apart = stage(placed.join(split, "band", "left_semi").select(F.col("leader").alias("family"), "doc_id").distinct(), f"{work_dir}/apart")
    ids = stage(apart.select("doc_id").distinct(), f"{work_dir}/apart-ids")
    sets = stage(_full_sets(documents, ids, words_per_shingle), f"{work_dir}/apart-sets")
    families = _Families(apart, sets, sketch, least_percent, work_dir)
    roots = stage(_join_groups(roots, confirmed(families.with_most_usual(roots), "usual")), f"{work_dir}/roots")
    groups = _join_groups(roots, confirmed(families.possible(roots), "possible")).withColumnRenamed("node", "class_id")
    component = F.coalesce("root", "class_id")
    return members.join(groups, "class_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
