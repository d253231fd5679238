"""Packing documents into training sequences next to lexically similar ones.

Long documents fill whole windows by themselves.  What is left of each document is dealt to
shards of a bounded number of tokens, by content: documents are ordered by the terms that describe
them, and shards are runs of that order, so similar documents meet however many shards there are.  In a shard, a BM25 inverted index over token ids returns
unused neighbours for a seed document, which fill its window greedily; the last neighbour is cut
where the window ends and its rest stays available.  So only a shard's last window has padding.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starhouse.llm.text_arrays import RunHashes, byte_values, mix, slices, utf8_arrays
from starhouse.sources.workspace import stage

SHARD_TOKENS = 2 << 20
# Documents looked at per shard to find where shards begin.
SHARD_SAMPLE = 256
# Bits of a place in the order of documents that each of its three parts takes.
PLACE_BITS = 21
CACHED_WORDS = 400_000
# Text tokenized at once.
TOKENIZED_BYTES = 1 << 20
QUERY_TERMS = 24
NEIGHBOURS = 64
K1, B = 1.2, 0.75
PACKED = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


class _WordIds:
    """Token ids of words, kept in arrays; a Python object per word would take ten times the memory.

    Words are looked up by their hashes, which stay sorted, and then compared themselves.
    """

    def __init__(self):
        # The empty word has no ids.
        self.words = pa.array([""])
        self.uses = np.zeros(1, dtype=np.int32)
        self.ids = np.zeros(0, dtype=np.int32)
        self.first = np.zeros(2, dtype=np.int64)
        self.hashes = _word_hashes(self.words)
        self.numbers = np.zeros(1, dtype=np.int32)

    def find(self, words: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, or -1 if it is not known."""
        numbers = self.numbers[np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)]
        same = pc.equal(self.words.take(pa.array(numbers)), words).to_numpy(zero_copy_only=False)
        return np.where(same, numbers, -1)

    def add(self, words: pa.Array, hashes: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        """Number new words in their order; ``ids`` holds the ids of all of them end to end."""
        order = np.argsort(hashes)
        places = np.searchsorted(self.hashes, hashes[order])
        self.hashes = np.insert(self.hashes, places, hashes[order])
        self.numbers = np.insert(self.numbers, places, len(self.words) + order)
        self.words = pa.concat_arrays([self.words, words])
        self.uses = np.append(self.uses, np.zeros(len(words), np.int32))
        self.ids = np.concatenate([self.ids, ids])
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(sizes)])

    def of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the numbered words end to end, and where each word's ids start (one more than words)."""
        first = self.first[numbers]
        sizes = self.first[numbers + 1] - first
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[np.repeat(first - ends[:-1], sizes) + np.arange(ends[-1])], ends

    def forget(self, most: int) -> None:
        """Keep the ``most`` words used most often; earlier uses count half from now on."""
        kept = np.sort(np.argsort(-self.uses, kind="stable")[:most])
        renumbered = np.full(len(self.words), -1, dtype=np.int32)
        renumbered[kept] = np.arange(len(kept))
        numbers = renumbered[self.numbers]
        self.hashes, self.numbers = self.hashes[numbers >= 0], numbers[numbers >= 0]
        self.ids, self.first = self.of(kept)
        self.words, self.uses = self.words.take(pa.array(kept)), self.uses[kept] // 2


def _word_hashes(words: pa.Array) -> np.ndarray:
    data, ends = utf8_arrays(words)
    return RunHashes(byte_values(0)[data]).of(ends[:-1], ends[1:])


_LETTERS = "a-zÀ-ÖØ-öø-ÿ"
# Marks between a letter and white space.  An apostrophe may belong to the word, and angle brackets and bars to a special token.
_CLOSING_MARKS = rf"([{_LETTERS}])([.,:;!?\"()*#$%&/+=-]+)([ \n])"
# Words encoded as one text.
JOINED_WORDS = 1_000


class WordTokenizer:
    """Token ids of texts, remembering the ids of frequent words.

    For tokenizers that ignore case, drop white space and never join a word with the next or with a
    mark after it, a text's ids are those of its words in order, and most words have been seen before.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._known = _WordIds()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        # Whether an id ends a run of letters.
        self._closes = np.zeros(max(vocabulary.values(), default=0) + 1, dtype=bool)
        if suffix:
            self._closes[[number for token, number in vocabulary.items() if token.endswith(suffix)]] = True

    def _encode_all(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts end to end, and the number of ids of each."""
        ids = [text.ids for text in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.int32, sizes.sum()), sizes

    def _encode_letters(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """``_encode_all`` for words of letters only: many are encoded as one text, and cut where an id ends a word."""
        ids, _ = self._encode_all([" ".join(words[i: i + JOINED_WORDS]) for i in range(0, len(words), JOINED_WORDS)])
        ends = np.flatnonzero(self._closes[ids]) + 1
        return (ids, np.diff(ends, prepend=0)) if len(ends) == len(words) else self._encode_all(words)

    def _numbers(self, words: pa.Array) -> np.ndarray:
        """The numbers of distinct words among the known ones, after encoding those not known yet."""
        known = self._known
        hashes = _word_hashes(words)
        numbers = known.find(words, hashes)
        unseen = np.flatnonzero(numbers < 0)
        letters = pc.match_substring_regex(words.take(pa.array(unseen)), f"^[{_LETTERS}]+$").to_numpy(zero_copy_only=False)
        for chosen, encode in ((unseen[letters], self._encode_letters), (unseen[~letters], self._encode_all)):
            numbers[chosen] = len(known.words) + np.arange(len(chosen))
            new = words.take(pa.array(chosen))
            known.add(new, hashes[chosen], *encode(new.to_numpy(zero_copy_only=False).tolist()))
        known.uses[numbers] += 1
        return numbers

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the number of ids of each text; null is an empty text."""
        if len(self._known.words) > CACHED_WORDS:
            self._known.forget(CACHED_WORDS // 2)
        marked = pc.replace_substring_regex(pc.ascii_lower(pc.fill_null(texts, "")), _CLOSING_MARKS, r"\1 \2\3")
        split = pc.split_pattern(pc.replace_substring(marked, "\n", " "), " ")
        counts = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
        # Only the distinct words of the texts are looked up.
        coded = split.flatten().dictionary_encode()
        ids, ends = self._known.of(self._numbers(coded.dictionary.cast(pa.string()))[coded.indices.to_numpy()])
        return ids, np.diff(np.concatenate([[0], ends[np.cumsum(counts)]]))


@lru_cache(maxsize=2)
def _word_tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def _crc(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def tokenize_documents(documents: DataFrame, definition: str, window: int, end_id: int) -> DataFrame:
    """Per document: its number of ids, a checksum of each whole window, and the ids after the last whole window."""
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task has one core; more threads would only wait for it.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = _word_tokenizer(definition)
        for batch in slices(batches, "text", TOKENIZED_BYTES):
            ids, sizes = tokenizer.encode(batch.column("text"))
            totals, whole, tails = [], [], []
            for text_ids in np.split(ids, np.cumsum(sizes)[:-1]):
                text_ids = np.append(text_ids, end_id).astype("<u4")
                cut = len(text_ids) // window * window
                totals.append(len(text_ids))
                whole.append([_crc(text_ids[i: i + window]) for i in range(0, cut, window)])
                tail = text_ids[cut:]
                tails.append(tail.astype("<u2").tobytes() if tail.max(initial=0) < 1 << 16 else b"\0" + tail.tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(totals, pa.int64()), pa.array(whole, pa.list_(pa.int64())),
                 pa.array(tails, pa.binary())], ["doc_id", "doc_tokens", "whole", "tail"])

    return documents.select("doc_id", "text").mapInArrow(
        tokenize, "doc_id long, doc_tokens long, whole array<long>, tail binary")


def _tail_ids(tail: bytes) -> np.ndarray:
    """Two bytes an id; an odd number of bytes marks four bytes an id after the first byte."""
    return np.frombuffer(tail[1:], "<u4") if len(tail) % 2 else np.frombuffer(tail, "<u2")


def _distinct_terms(tails: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document number, term and count of every distinct pair, ordered by term."""
    terms = np.concatenate([*tails, np.zeros(0, np.uint16)])
    # Pairs are numbers of 32 bits if they fit, which sort faster.
    size = max(1, len(tails))
    kind = np.uint32 if (int(terms.max(initial=0)) + 1) * size < 1 << 32 else np.int64
    owner = np.repeat(np.arange(len(tails), dtype=kind), [len(t) for t in tails])
    pairs, counts = np.unique(terms.astype(kind) * kind(size) + owner, return_counts=True)
    terms, owner = np.divmod(pairs, kind(size))
    return owner.astype(np.int64), terms.astype(np.int64), counts


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(0, dtype=np.int64)
    for batch in batches:
        _, terms, _ = _distinct_terms([_tail_ids(tail) for tail in batch.column("tail").to_pylist()])
        counts = np.bincount(terms, minlength=len(totals))
        counts[: len(totals)] += totals
        totals = counts
    found = np.flatnonzero(totals)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(totals[found])], ["term", "documents"])


def term_order(frequency: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """The place of each term in a random order that favours rare terms.

    Two documents have the same first term with a probability of the rarity of the terms they share over that
    of all their terms.  Terms of a single document come last, as they tell nothing about others.
    """
    draws = ((mix(np.arange(len(rarity))) >> np.uint64(11)) + 0.5) / (1 << 53)
    places = np.empty(len(rarity), dtype=np.int64)
    places[np.argsort(-np.log(draws) / np.where(frequency > 1, rarity, 1e-12), kind="stable")] = np.arange(len(rarity))
    return places


def content_places(tails: list[np.ndarray], spread: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Places of documents in an order by their first term, their second term and the number in ``spread``."""
    last = (1 << PLACE_BITS) - 1
    sizes = np.array([len(t) for t in tails], dtype=np.int64)
    terms = np.append(order[np.concatenate([*tails, np.zeros(0, np.uint16)]).astype(np.int64)], last)
    starts = np.cumsum(sizes) - sizes
    first = np.where(sizes > 0, np.minimum.reduceat(terms, starts), last)
    terms[:-1][terms[:-1] == np.repeat(first, sizes)] = last
    second = np.where(sizes > 0, np.minimum.reduceat(terms, starts), last)
    return (np.minimum(first, last) << 2 * PLACE_BITS) | (np.minimum(second, last) << PLACE_BITS) | (spread & last)


def _deal(tokens: DataFrame, rows: int, shards: int, order: np.ndarray) -> DataFrame:
    """Add the ``shard`` of each document: a run of about equally many tokens in the order by content."""
    tokens = tokens.withColumn("spread", F.xxhash64("doc_id"))

    def places(batch: pa.RecordBatch) -> tuple[np.ndarray, list[np.ndarray]]:
        tails = [_tail_ids(tail) for tail in batch.column("tail").to_pylist()]
        return content_places(tails, batch.column("spread").to_numpy(), order), tails

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found, tails = places(batch)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array([len(t) for t in tails], pa.int64())], ["place", "tokens"])

    one_in = max(1, rows // (shards * SHARD_SAMPLE))
    sample = tokens.where(F.pmod(F.xxhash64("spread"), F.lit(one_in)) == 0).select("tail", "spread").mapInArrow(
        look, "place long, tokens long").toArrow().sort_by("place")
    passed = np.cumsum(sample["tokens"].to_numpy())
    cuts = np.searchsorted(passed, np.arange(1, shards) * (passed[-1] / shards)) if len(passed) else np.zeros(0, np.int64)
    bounds = sample["place"].to_numpy()[cuts]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                shard = pa.array(np.searchsorted(bounds, places(batch)[0], "right"), pa.int64())
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], shard], [*batch.schema.names[:-1], "shard"])

    return tokens.mapInArrow(deal, "doc_id long, doc_tokens long, whole array<long>, tail binary, shard long")


class Bm25Index:
    """Inverted index of a shard: postings with their BM25 weights, by term."""

    def __init__(self, tails: list[np.ndarray], rarity: np.ndarray, mean_length: float):
        self._size = len(tails)
        self._owner, terms, counts = _distinct_terms(tails)
        lengths = np.array([len(t) for t in tails])
        norm = K1 * (1 - B + B * lengths[self._owner] / mean_length)
        self._weight = rarity[terms] * counts * (K1 + 1) / (counts + norm)
        self._first = np.searchsorted(terms, np.arange(len(rarity) + 1))
        # Each document asks with its heaviest terms.
        order = np.lexsort((-self._weight, self._owner))
        begins = np.searchsorted(self._owner[order], np.arange(self._size + 1))
        self._asks = [terms[order[start: min(end, start + QUERY_TERMS)]] for start, end in zip(begins[:-1], begins[1:])]

    def neighbours(self, document: int, unused: np.ndarray) -> np.ndarray:
        """Unused documents that share a query term with ``document``, best first."""
        spans = [slice(self._first[t], self._first[t + 1]) for t in self._asks[document]]
        if not spans:
            return np.zeros(0, dtype=np.int64)
        scores = np.bincount(np.concatenate([self._owner[s] for s in spans]),
                             np.concatenate([self._weight[s] for s in spans]), self._size)
        scores[~unused] = 0
        best = np.argpartition(-scores, min(NEIGHBOURS, self._size - 1))[:NEIGHBOURS] if self._size > 1 else np.arange(1)
        best = best[scores[best] > 0]
        return best[np.lexsort((best, -scores[best]))]


def _pack_shard(table: pa.Table, window: int, rarity: np.ndarray, mean_length: float) -> pa.Table:
    """All pieces of a shard's documents with their sequence and place in it."""
    table = table.sort_by("doc_id")
    shard = table["shard"][0].as_py() << 32
    ids, totals, whole = (table[c].to_pylist() for c in ("doc_id", "doc_tokens", "whole"))
    tails = [_tail_ids(tail) for tail in table["tail"].to_pylist()]
    rows: list[tuple] = []
    sequence = 0
    for document, total, checksums in zip(ids, totals, whole):
        for number, checksum in enumerate(checksums):
            rows.append((document, number * window, window, checksum, total, shard + sequence, 0))
            sequence += 1
    index = Bm25Index(tails, rarity, mean_length)
    taken = np.zeros(len(tails), dtype=np.int64)
    left = np.array([len(t) for t in tails], dtype=np.int64)
    unused = left > 0
    filled = 0

    def place(document: int, length: int) -> None:
        nonlocal filled
        start = taken[document]
        piece = tails[document][start: start + length]
        rows.append((ids[document], len(whole[document]) * window + int(start), length, _crc(piece), totals[document],
                     shard + sequence, filled))
        filled += length
        taken[document] += length
        left[document] -= length
        unused[document] = left[document] > 0

    seed = 0
    while True:
        while seed < len(tails) and not unused[seed]:
            seed += 1
        if seed == len(tails):
            break
        filled = 0
        place(seed, int(left[seed]))
        asking = seed
        while filled < window:
            near = index.neighbours(asking, unused)
            if not len(near):
                near = np.flatnonzero(unused[seed:])[:NEIGHBOURS] + seed
                if not len(near):
                    break
            for document in near:
                if left[document] <= window - filled:
                    asking = int(document)
                    place(asking, int(left[asking]))
            if filled < window and unused[near].any():
                cut = int(near[unused[near]][0])
                place(cut, int(min(left[cut], window - filled)))
        sequence += 1
    columns = list(zip(*rows)) or [[]] * 7
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    return pa.table([pa.array(c, pa.int64()) for c in columns], names)


def pack_documents(documents: DataFrame, tokenizer_json: str, work_dir: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack every document into sequences of at most ``window`` tokens.

    ``tokenizer_json`` is the definition of a tokenizer that drops white space (see ``WordTokenizer``).  A
    document is its ids followed by ``end_id``; a null or empty text is ``end_id`` alone.  Returns one row per
    piece: ``doc_id``, ``start`` (its document's ids before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.  Repeated
    rows are packed as often as they occur; other columns are ignored.
    """
    tokens = stage(tokenize_documents(documents, tokenizer_json, window, end_id), f"{work_dir}/tokens")
    # At most one row per token id of the vocabulary.
    counts = tokens.select("tail").mapInArrow(_count_terms, "term long, documents long").groupBy("term").agg(
        F.sum("documents").alias("documents")).toArrow()
    tail_tokens = F.floor(F.length("tail") / 2)
    rows, total = tokens.agg(F.count("*"), F.coalesce(F.sum(tail_tokens), F.lit(0))).first()
    frequency = np.zeros(int(counts["term"].to_numpy().max(initial=0)) + 1)
    frequency[counts["term"].to_numpy()] = counts["documents"].to_numpy()
    rarity = np.log1p((rows - frequency + 0.5) / (frequency + 0.5))
    shards = -(-total // SHARD_TOKENS) or 1
    mean_length = max(1.0, total / max(1, rows))
    dealt = _deal(tokens, rows, shards, term_order(frequency, rarity)) if shards > 1 else tokens.withColumn("shard", F.lit(0))
    return dealt.groupBy("shard").applyInArrow(
        lambda table: _pack_shard(table, window, rarity, mean_length), PACKED)
