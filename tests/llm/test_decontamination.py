import tracemalloc

import pyarrow as pa

from starhouse.llm import decontamination, text_arrays
from starhouse.llm.jobs import leaked_passages

PASSAGE = " ".join(f"w{i}" for i in range(40))


def find(spark, texts, items=((1, PASSAGE), (2, "Short one."), (3, None), (4, "")), **options):
    documents = spark.createDataFrame([(i, t, 5) for i, t in texts.items()], "doc_id long, text string, item_id int")
    found = decontamination.find_passages(documents, spark.createDataFrame(list(items), "item_id long, text string"), **options)
    return {r.doc_id: (r.item_ids, round(r.coverage, 3)) for r in found.collect()}


def test_exact_reordered_and_partial_passages(spark, monkeypatch):
    words = PASSAGE.split()
    texts = {
        0: "x " * 50 + PASSAGE + " y", 1: " ".join(words[20:] + ["and"] + words[:20]), 2: " ".join(words[:31]), 3: " ".join(words[:32]),
        4: PASSAGE.upper().replace(" ", ",\n"), 5: None, 6: "", 7: " ".join(words[::-1]), 8: "a short ONE!", 9: (PASSAGE + " ") * 500,
        10: " ".join(words[:20]) + " z " + " ".join(words[:20]),
    }
    expected = {0: ([1], 1.0), 1: ([1], 1.0), 3: ([1], 0.8), 4: ([1], 1.0), 8: ([2], 1.0), 9: ([1], 1.0)}
    assert find(spark, texts) == expected
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 60)
    assert find(spark, texts) == expected
    assert find(spark, texts, items=()) == {}


def test_short_pieces_of_a_passage_count(spark):
    sentences = ["a1 a2 a3 a4.", "b1 b2 b3.", "c1 c2 c3 c4 c5 c6.", "d1 d2 d3 d4."]
    words = " ".join(sentences).split()
    texts = {0: " ".join(sentences[::-1]), 1: " ".join(words[:3] + ["other"] + words[4:]), 2: " ".join(sentences[1::-1]),
             3: "a1 a2 x a3 a4 x b1 b2 x b3 c1 x c2 c3 x c4 c5 x c6 d1 x d2 d3 d4", 4: " ".join(words[:3])}
    assert find(spark, texts, items=[(1, " ".join(words))]) == {0: ([1], 1.0), 1: ([1], round(16 / 17, 3))}


def test_memory_does_not_grow_with_the_batch():
    passages = decontamination.Passages([1], pa.array([PASSAGE]))
    batch = pa.record_batch([pa.array(range(400), pa.int64()), pa.array(["some other words " * 600 + PASSAGE] * 400)], ["doc_id", "text"])
    text_arrays._powers.cache_clear()
    tracemalloc.start()
    found = sum(part.num_rows for part in decontamination._search(iter([batch]), passages, 0.8))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == 400
    assert peak < 50_000_000


def test_tiles_do_not_overlap():
    # The longest match takes words 0-9; what the second one has left over is long enough, the third's is not.
    assert decontamination.tile([(10, 0, 0), (9, 6, 50), (6, 5, 80)], 20, 5) == 15
    assert decontamination.tile([(10, 0, 0), (8, 6, 50)], 20, 5) == 10


def test_whole_table(spark, small_dir):
    def plain(text):
        return f" {' '.join(''.join(c if c.isalnum() or ord(c) > 127 else ' ' for c in text or '').lower().split())} "

    items = {r.item_id: plain(r.text) for r in spark.read.parquet(f"{small_dir}/benchmark.parquet").collect()}
    documents = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    holding = {d.doc_id for d in documents if any(item in plain(d.text) for item in items.values())}
    found = {r.doc_id for r in leaked_passages(spark, small_dir).collect()}
    assert holding and holding <= found
    assert len(found) < len(holding) + 5
