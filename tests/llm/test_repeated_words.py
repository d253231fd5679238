import hashlib
import re

import pytest

from starhouse.llm.jobs import documents_without_repeated_words
from starhouse.llm.repeated_words import remove_repeated_words


def expected(texts: dict, size=13):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text in texts.items()}
    first = {}
    for i in sorted(words):
        for s in range(len(words[i]) - size + 1):
            first.setdefault(tuple(words[i][s: s + size]), i)
    out = set()
    for i, w in words.items():
        gone = {s + k for s in range(len(w) - size + 1) if first[tuple(w[s: s + size])] < i for k in range(size)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        out.add((i, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_whole_table_matches_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()}
    assert {tuple(r) for r in documents_without_repeated_words(spark, data_dir).collect()} == expected(texts)


def test_odd_texts(spark, tmp_path):
    run = " ".join(f"é{i}" for i in range(20))
    texts = {5: run, 1: None, 2: "", 3: " \t\n", 7: f"a  {run}\n{run} b", 8: " ".join(run.split()[4:17]), 9: " ".join(run.split()[4:16]),
             10: "x " * 40_000, 11: "x " * 30 + "y", 12: "end " + run + "\n\n"}
    frame = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, slice_id int")
    assert {tuple(r) for r in remove_repeated_words(frame, str(tmp_path / "a"), slice_bytes=300).collect()} == expected(texts)
    assert remove_repeated_words(frame.limit(0), str(tmp_path / "b")).count() == 0
