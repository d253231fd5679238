import hashlib
import random

import numpy as np
import pytest

from starhouse.llm import repeated_bytes
from starhouse.llm.jobs import documents_without_repeated_bytes
from starhouse.llm.repeated_bytes import remove_repeated_bytes
from starhouse.llm.suffix_sort import Suffixes


def expected(texts: dict, size=100):
    seen, out = set(), set()
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = bytearray(len(data) + 1)
        reach = 0
        for s in range(len(data) - size + 1):
            piece = data[s: s + size]
            if piece in seen:
                for k in range(max(s, reach), s + size):
                    gone[k] = 1
                reach = s + size
            seen.add(piece)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not before for g, before in zip(gone, b"\0" + gone))
        out.add((i, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_whole_table_matches_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()}
    assert {tuple(r) for r in documents_without_repeated_bytes(spark, data_dir).collect()} == expected(texts)


@pytest.mark.parametrize("size", [6, 20])
def test_random_texts(spark, tmp_path, size):
    draw = random.Random(size)
    pool = ["".join(draw.choice("abé ") for _ in range(40)) for _ in range(6)]
    texts = {i: "".join(p[draw.randrange(20): draw.randrange(20, 40)] for p in draw.choices(pool, k=draw.randrange(5))) for i in range(80)}
    texts |= {90: None, 91: "", 92: "a" * 3_000, 93: "ab" * 900}
    frame = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, range int")
    found = remove_repeated_bytes(frame, str(tmp_path / "a"), size=size, slice_bytes=200)
    assert {tuple(r) for r in found.collect()} == expected(texts, size)
    assert remove_repeated_bytes(frame.limit(0), str(tmp_path / "b")).count() == 0


def test_line_of_many_documents_is_not_compared_in_one_task(spark, tmp_path, monkeypatch):
    extend = repeated_bytes._extend

    def bounded(table, half):
        _, counts = np.unique(np.concatenate([np.frombuffer(h, np.uint64) for h in table["hashes"].to_pylist()]), return_counts=True)
        assert counts.max() <= 30
        return extend(table, half)

    monkeypatch.setattr(repeated_bytes, "_extend", bounded)
    monkeypatch.setattr(repeated_bytes, "GROUPED_ROWS", 30)
    draw = random.Random(3)
    own = ["".join(draw.choice("abcdé ") for _ in range(60)) for _ in range(150)]
    line = "This line stands in every document."
    texts = {i: own[i] + line + own[i * 7 % 40] + (line if i % 3 else "") for i in range(150)}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = remove_repeated_bytes(frame, str(tmp_path / "a"), size=20, slice_bytes=900)
    assert {tuple(r) for r in found.collect()} == expected(texts, 20)


def test_sorting_within_groups():
    draw = np.random.default_rng(0)
    rows, group = draw.integers(0, 2, (500, 7)).astype(np.uint8), np.sort(draw.integers(0, 20, 500))
    order = Suffixes(rows).sort(group)
    assert order.tolist() == sorted(range(500), key=lambda i: (group[i], rows[i].tobytes(), i))
