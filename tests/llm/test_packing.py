import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starhouse.llm import packing
from starhouse.llm.jobs import packed_documents

DEFINITION = open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8").read()


def check(rows, texts: dict, window=2048):
    """Every id lies in exactly one piece, checksums agree, and sequences have no gaps.  Returns the share of padding."""
    tokenizer = Tokenizer.from_str(DEFINITION)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(texts)
    for doc_id, text in texts.items():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], dtype="<u4")
        at = 0
        for r in sorted(pieces[doc_id], key=lambda r: r.start):
            assert r.start == at and r.length > 0 and r.doc_tokens == len(ids)
            assert r.ids_crc32 == zlib.crc32(ids[at: at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= window
    return 1 - sum(r.length for r in rows) / (window * len(sequences))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_whole_table(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()}
    assert check(packed_documents(spark, data_dir).collect(), texts) < 0.01


def test_odd_texts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(packing, "CACHED_WORDS", 5)
    texts = {0: None, 1: "", 2: " \n\n ", 3: "It's 12 o'clock NOW é <|endoftext|> x", 4: "word " * 30_000, 5: "a" * 9_000,
             6: "\U0001f600\tA\r\nb", 7: "It's 12 o'clock NOW"}
    frame = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, shard int")
    check(packing.pack_documents(frame, DEFINITION, str(tmp_path / "a")).collect(), texts)
    assert packing.pack_documents(frame.limit(0), DEFINITION, str(tmp_path / "b")).count() == 0


def test_neighbours_share_words():
    # Two made-up topics; the index prefers documents of the seed's own.
    tails = [np.array([topic * 100 + i, topic * 100 + i + 1, 5], dtype=np.uint16) for i in range(1, 9) for topic in (1, 2)]
    index = packing.Bm25Index(tails, np.ones(400), 3.0)
    unused = np.ones(len(tails), dtype=bool)
    unused[0] = False
    assert index.neighbours(0, unused)[0] == 2


def test_similar_documents_meet_in_many_shards(spark, tmp_path, monkeypatch):
    # Made-up documents on 40 topics: half of their words belong to the topic, the others occur everywhere.
    monkeypatch.setattr(packing, "SHARD_TOKENS", 2_000)
    draw = random.Random(1)
    words = [w for w in Tokenizer.from_str(DEFINITION).get_vocab() if w.isascii() and w.isalpha() and w.islower() and len(w) > 4]
    words = draw.sample(sorted(words), 40 * 12 + 50)
    topics, common = [words[i * 12: i * 12 + 12] for i in range(40)], words[-50:]
    texts = {i: " ".join(draw.choices(topics[i % 40], k=15) + draw.choices(common, k=15)) for i in range(1_200)}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = packing.pack_documents(frame, DEFINITION, str(tmp_path / "a"), window=128).collect()
    assert check(rows, texts, window=128) < 0.1
    sequences = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.offset):
        sequences[r.sequence_id].append(r.doc_id % 40)
    assert len({s >> 32 for s in sequences}) > 15
    same = [topic == parts[0] for parts in sequences.values() for topic in parts[1:]]
    assert sum(same) > 0.6 * len(same), sum(same) / len(same)


def test_word_tokenizer_gives_the_ids_of_the_whole_text():
    draw = random.Random(8)
    parts = ["a", "b", "The", "word", "É", "é", "ß", ".", ",", "..", "., ", ". ", ", ", " ", "  ", "\n", ".\n", "\t", "'s", "'", "7", "12", "-", "(", "　", "漢", "😀", "x."]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randrange(30))) for _ in range(4000)] + [None, ""]
    ids, sizes = packing.WordTokenizer(DEFINITION).encode(pa.array(texts))
    library = Tokenizer.from_str(DEFINITION)
    for text, got in zip(texts, np.split(ids, np.cumsum(sizes)[:-1])):
        assert got.tolist() == library.encode(text or "", add_special_tokens=False).ids, text


def test_closing_marks_and_special_tokens_keep_their_ids():
    draw = random.Random(9)
    parts = ["word", "É", "ñ", "ß", "÷", "ǆ", "e\u0301", "\u0338", "!", "***", ",%%%", ")", '"', "=", "-", "'", "'s", "<|endoftext|>", "|", ">", " ", " ", "\n", "\t", "7"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randrange(12))) for _ in range(20_000)]
    ids, sizes = packing.WordTokenizer(DEFINITION).encode(pa.array(texts))
    library = Tokenizer.from_str(DEFINITION)
    for text, got in zip(texts, np.split(ids, np.cumsum(sizes)[:-1])):
        assert got.tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_new_words_are_encoded_together_and_only_once():
    class Counting:
        """Counts the texts that a tokenizer encodes."""
        texts = 0

        def __init__(self, tokenizer):
            self._tokenizer = tokenizer

        def encode_batch_fast(self, texts, add_special_tokens):
            self.texts += len(texts)
            return self._tokenizer.encode_batch_fast(texts, add_special_tokens=add_special_tokens)

    draw = random.Random(10)
    text = " ".join("".join(draw.choices("abcdeéñ", k=9)) for _ in range(5_000))
    words = packing.WordTokenizer(DEFINITION)
    words._tokenizer = counting = Counting(words._tokenizer)
    first, _ = words.encode(pa.array([text]))
    assert first.tolist() == Tokenizer.from_str(DEFINITION).encode(text, add_special_tokens=False).ids
    assert 0 < counting.texts <= 10
    again, _ = words.encode(pa.array([text, "." + text]))
    assert again.tolist()[: len(first)] == first.tolist()
    assert counting.texts <= 11


def test_words_with_equal_hashes_keep_their_own_ids(monkeypatch):
    monkeypatch.setattr(packing, "_word_hashes", lambda words: np.zeros(len(words), dtype=np.uint64))
    words, library = packing.WordTokenizer(DEFINITION), Tokenizer.from_str(DEFINITION)
    for text in ("one two three", "three two four, one", "one"):
        assert words.encode(pa.array([text]))[0].tolist() == library.encode(text, add_special_tokens=False).ids
