import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from starhouse.llm import near_duplicates
from starhouse.llm.components import component_roots
from starhouse.llm.jobs import near_duplicate_documents


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i: i + 2]) for i in range(len(words) - 1)} or ({tuple(words)} if words else set())


def expected(texts: dict, hot: int = 400):
    sets = {i: shingles(text) for i, text in texts.items()}
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    holders = {}
    for i, s in sets.items():
        for shingle in s:
            holders.setdefault(shingle, []).append(i)
    sharing = {(a, b) for ids in holders.values() if len(ids) < hot for a, b in combinations(sorted(ids), 2)}
    for a, b in sorted(sharing):
        common = len(sets[a] & sets[b])
        if 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {(i, len(sets[i]), find(i), find(i) == i) for i in texts}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_whole_table_matches_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()}
    assert {tuple(r) for r in near_duplicate_documents(spark, data_dir).collect()} == expected(texts)


def test_chains_and_odd_texts(spark, tmp_path):
    draw = random.Random(2)
    chain = [f"w{i}" for i in range(60)]
    texts = {0: None, 1: "", 2: " \n", 3: "one", 4: "ONE ", 5: "one two", 6: "two one"}
    for i in range(10, 60):
        texts[i] = " ".join(chain)
        chain[draw.randrange(60)] = f"x{i}"
    frame = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, bands string")
    found = near_duplicates.near_duplicate_groups(frame, str(tmp_path / "a"), words_per_shingle=2)
    assert {tuple(r) for r in found.collect()} == expected(texts)
    assert near_duplicates.near_duplicate_groups(frame.limit(0), str(tmp_path / "b")).count() == 0


def test_large_family_of_edited_copies(spark, tmp_path):
    # Copies of one text and of a shortened version, with few to many changed words.
    draw = random.Random(6)
    original = [f"w{i}" for i in range(80)]
    texts = {}
    for i in range(400):
        words = original[: 80 if i % 3 else 55]
        for _ in range(draw.randrange(0, 9)):
            words = words[:]
            words[draw.randrange(len(words))] = f"x{draw.randrange(40)}"
        texts[i] = " ".join(words)
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(frame, str(tmp_path / "a"), words_per_shingle=2)
    want = expected(texts, hot=1000)
    assert {tuple(r) for r in found.collect()} == want and len({row[2] for row in want}) > 20


def test_signature_estimates_similarity():
    draw = np.random.default_rng(1)
    for size in (3, 40, 3000):
        errors = []
        for _ in range(30):
            union = draw.integers(0, 1 << 62, 2 * size).astype(np.uint64)
            one, other = union[: size + size // 2], union[size // 2:]
            signature = near_duplicates.super_min_hash(np.concatenate([one, other]), np.array([0, len(one), len(one) + len(other)]))
            errors.append((signature[0] == signature[1]).mean() - len(np.intersect1d(one, other)) / len(union))
        assert abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.06


def test_components_of_a_long_path(spark):
    path = [(i, i + 1) for i in range(300)] + [(1000, 1001)]
    roots = component_roots(spark.createDataFrame(path, "a long, b long")).collect()
    assert {(r.node, r.root) for r in roots} == {(i, 0) for i in range(1, 301)} | {(1001, 1000)}
