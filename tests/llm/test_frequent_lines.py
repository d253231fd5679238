import hashlib

import numpy as np
import pytest

from starhouse.llm.frequent_lines import drop_frequent_lines, index_lines
from starhouse.llm.jobs import documents_without_frequent_lines
from starhouse.llm.perfect_hash import PerfectHash

SPACES = " \t\n\v\f\r"
LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


def expected(rows: list, least: int, counted: list | None = None):
    """Kept text per row, from plain counts of whole lines."""
    split = [[(line, line.strip(SPACES).translate(LOWER)) for line in (text or "").split("\n")] for _, text in rows]
    counts: dict = {}
    for _, text in rows if counted is None else counted:
        for key in {line.strip(SPACES).translate(LOWER) for line in (text or "").split("\n")}:
            counts[key] = counts.get(key, 0) + 1
    out = []
    for (doc_id, _), lines in zip(rows, split):
        kept = [line for line, key in lines if not key or counts.get(key, 0) < least]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_whole_table_matches_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()]
    want = sorted(((i, n, d, hashlib.sha256(t.encode()).hexdigest()) for i, t, n, d in expected(rows, 10)), key=repr)
    assert any(row[2] for row in want)
    assert sorted((tuple(r) for r in documents_without_frequent_lines(spark, data_dir).collect()), key=repr) == want


def test_odd_lines_ids_and_tables(spark, tmp_path):
    rows = [(1, None), (2, ""), (3, "\n"), (4, "Menu\n\n x "), (4, "Menu\n\n x "), (None, " MENU\t\r\nlast"), (None, "a\nmenu"), (5, "menu"),
            (6, "menu\nmenu\nÉté\n"), (7, "été\n" * 3), (8, "x\n" + "long " * 100_000 + "\nMenu"), (9, " menu"), (10, "\n\nmenu\n")]
    frame = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, shard string").repartition(3)
    for least in (1, 2, 3, 8):
        got = drop_frequent_lines(frame, str(tmp_path / str(least)), least, slice_bytes=40, lines_per_shard=4).collect()
        assert sorted((tuple(r) for r in got), key=repr) == expected(rows, least)
    assert drop_frequent_lines(frame.limit(0), str(tmp_path / "empty")).count() == 0


def test_lines_counted_in_another_corpus(spark, tmp_path):
    counted = [(i, f"shared\nonly {i}\n{'pair' if i < 2 else ''}") for i in range(30)]
    other = [(1, "Shared\nnew"), (2, "pair\nonly 7\nshared "), (3, "new\nnew")]
    index = index_lines(spark.createDataFrame(counted, "doc_id long, text string"), str(tmp_path / "index"), lines_per_shard=8)
    assert index.count() > 2
    got = drop_frequent_lines(spark.createDataFrame(other, "doc_id long, text string"), str(tmp_path / "run"), 2, index)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == expected(other, 2, counted)


def test_perfect_hash_numbers_each_key_once():
    draw = np.random.default_rng(5)
    for size in (0, 1, 2, 1000, 100_000):
        keys = np.unique(draw.integers(0, 1 << 63, size).astype(np.uint64))
        table = PerfectHash.from_bytes(PerfectHash.build(keys).to_bytes())
        assert np.array_equal(np.sort(table.numbers(keys)), np.arange(len(keys)))
    assert sum(map(len, table.to_bytes())) * 8 < 5 * len(keys)
