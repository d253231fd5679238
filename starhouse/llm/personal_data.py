"""Finding personal data: fixed patterns, and a character model for what they miss.

The patterns find e-mail addresses, IP addresses, card numbers and telephone numbers.  The model is a
bidirectional LSTM with a conditional random field on top, trained on labelled spans.  It reads
overlapping windows; where their spans disagree, the set of spans with the best total score over the
whole text is taken.  Its spans are added to those of the patterns, never put in their place.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.llm.sequence_tagger import SequenceTagger, train_tagger
from starhouse.llm.text_arrays import slices

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, str]

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOTTED = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3,}+")
_FOUR_PARTS = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]){13,}+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

WINDOW, STRIDE = 64, 32
# Every kind of personal data above holds one of these, so windows without them need no reading.
_TELLING = re.compile(r"[0-9@]")
LEAST_LENGTH = 7


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> list[Span]:
    """Spans ``(start, end, kind)`` in code points, by start and then kind.  Spans of one kind do not overlap."""
    spans: list[Span] = []
    free = 0
    if "@" in text:
        for match in _DOMAIN.finditer(text):
            # The local part reaches back to the last character it cannot hold, or to the match before.
            low = max(free, text.rfind("@", free, match.start()) + 1)
            start = low + len(text[low: match.start()].rstrip(_LOCAL))
            if start < match.start():
                spans.append((start, match.end(), "email"))
                free = match.end()
    for chain in _DOTTED.finditer(text):
        for match in _FOUR_PARTS.finditer(text, chain.start(), chain.end()):
            if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in match[0].split(".")):
                spans.append((match.start(), match.end(), "ip"))
    for match in _CARD.finditer(text):
        digits = _digits(match[0])
        if 14 <= len(digits) <= 19 and _luhn(digits):
            spans.append((match.start(), match.end(), "card"))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 10 <= len(_digits(match[0])) <= 15:
                spans.append((match.start(), match.end(), "phone"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def _codes(text: str) -> np.ndarray:
    """Characters as small numbers: ASCII as it is, everything else as one."""
    return np.minimum(np.frombuffer(text.encode("utf-32-le"), np.uint32), 127).astype(np.int64)


def labelled_windows(texts: list[str], seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Training windows around pattern spans and around other digits, with one tag per character.

    Half of the telephone and card numbers are rewritten in ways that the patterns do not know (no plus
    sign, other separators), so that the model learns the surroundings and shapes rather than the patterns.
    """
    draw = np.random.default_rng(seed)
    codes, tags = [], []
    for text in texts:
        spans = pattern_spans(text)
        inside = {i for start, end, _ in spans for i in range(start, end)}
        others = [m.start() for m in _TELLING.finditer(text) if m.start() not in inside][:: 16]
        for start, end, kind in spans + [(i, i, "") for i in others]:
            shift = int(draw.integers(0, max(1, WINDOW - (end - start))))
            low = max(0, start - shift)
            piece, marks = text[low: low + WINDOW], np.zeros(WINDOW, dtype=np.int64)
            for a, b, k in spans:
                marks[max(0, a - low): max(0, b - low)] = 1 + KINDS.index(k)
            if kind in ("phone", "card") and draw.random() < 0.5 and end - low <= WINDOW:
                changed = text[start:end].lstrip("+").translate({32: 46, 45: 46} if draw.random() < 0.5 else {})
                cut = (end - start) - len(changed)
                piece = text[low:start] + changed + text[end: low + WINDOW + cut]
                marks = np.concatenate([marks[: start - low], marks[start - low + cut:], np.zeros(cut, np.int64)])
            row = np.zeros(WINDOW, dtype=np.int64)
            row[: len(piece)] = _codes(piece)[:WINDOW]
            codes.append(row)
            tags.append(marks[:WINDOW])
    if not codes:
        return np.zeros((0, WINDOW), np.int64), np.zeros((0, WINDOW), np.int64)
    return np.stack(codes), np.stack(tags)


def train_detector(documents: DataFrame, max_documents: int = 1_500, max_characters: int = 20_000) -> SequenceTagger:
    """Train on a bounded sample: documents with digits or @ and the smallest hashed ids, none longer than the bound."""
    sample = documents.where(F.col("text").rlike("[0-9@]") & (F.length("text") <= max_characters)).select("doc_id", "text")
    rows = sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents).toArrow()
    codes, tags = labelled_windows(rows["text"].to_pylist())
    return train_tagger(codes, tags, n_tags=1 + len(KINDS))


def _windows(text: str) -> list[int]:
    """Starts of the windows that hold a digit or @; each text position lies in two windows."""
    starts = {max(0, k) * STRIDE for m in _TELLING.finditer(text) for k in (m.start() // STRIDE - 1, m.start() // STRIDE)}
    return sorted(starts)


def reconcile(candidates: list[tuple[int, int, str, float]], fixed: list[Span]) -> list[Span]:
    """The non-overlapping candidates with the highest total score, none of which touches a fixed span."""
    taken = sorted((start, end) for start, end, _ in fixed)
    reach = np.maximum.accumulate([end for _, end in taken]) if taken else np.zeros(0)

    def is_free(start: int, end: int) -> bool:
        before = bisect_right(taken, (end - 1, float("inf")))
        return before == 0 or reach[before - 1] <= start

    best: dict[Span, float] = {}
    for start, end, kind, score in candidates:
        if is_free(start, end):
            best[start, end, kind] = max(score, best.get((start, end, kind), 0.0))
    spans = sorted(best, key=lambda s: (s[1], s[0], s[2]))
    ends = [end for _, end, _ in spans]
    totals, choice = [0.0], []
    for number, span in enumerate(spans):
        before = bisect_right(ends, span[0], 0, number)
        choice.append(before if totals[before] + best[span] > totals[-1] else -1)
        totals.append(max(totals[-1], totals[before] + best[span]))
    found, at = [], len(spans)
    while at:
        if choice[at - 1] < 0:
            at -= 1
        else:
            found.append(spans[at - 1])
            at = choice[at - 1]
    return found[::-1]


def detect(texts: list[str], model: SequenceTagger) -> Iterator[tuple[list[Span], list[Span]]]:
    """For each text, the spans of the patterns and those the model adds."""
    places = [(number, start) for number, text in enumerate(texts) for start in _windows(text)]
    candidates: list[list[tuple[int, int, str, float]]] = [[] for _ in texts]
    for low in range(0, len(places), 2_048):
        part = places[low: low + 2_048]
        codes = np.zeros((len(part), WINDOW), dtype=np.int64)
        for row, (number, start) in zip(codes, part):
            piece = _codes(texts[number][start: start + WINDOW])
            row[: len(piece)] = piece
        tags, scores = model.decode(codes)
        edges = np.diff(np.pad(tags, ((0, 0), (1, 1))), axis=1) != 0
        for row in np.flatnonzero(tags.any(axis=1)):
            number, start = part[row]
            length = min(WINDOW, len(texts[number]) - start)
            cuts = np.flatnonzero(edges[row]).tolist()
            for a, b in zip(cuts[:-1], cuts[1:]):
                # A span that a window's edge cuts off is whole in the next window.
                whole = (a > 0 or start == 0) and (b < length or start + length == len(texts[number]))
                if tags[row, a] and whole and LEAST_LENGTH <= b - a and b <= length:
                    candidates[number].append((start + a, start + b, KINDS[tags[row, a] - 1], float(scores[row, a:b].mean())))
    for text, found in zip(texts, candidates):
        base = pattern_spans(text)
        yield base, reconcile([c for c in found if c[3] > 0.9 and _TELLING.search(text, c[0], c[1])], base)


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]))))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    for batch in slices(batches, "text"):
        yield batch, [text or "" for text in batch.column("text").to_pylist()]


def find_personal_data(documents: DataFrame, model: SequenceTagger) -> DataFrame:
    """Personal data in every document.

    Returns ``doc_id``, the number of pattern spans of each kind, ``base_sha256`` (of the pattern spans written
    ``kind:start:end`` and joined by commas) and ``spans`` (all spans, written likewise).  A null or empty text
    has none; other columns are ignored.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _read(batches):
            found = list(detect(texts, model))
            counts = [pa.array([sum(k == kind for _, _, k in base) for base, _ in found], pa.int64()) for kind in KINDS]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *counts,
                 pa.array([hashlib.sha256(_joined(base).encode()).hexdigest() for base, _ in found]),
                 pa.array([_joined(base + added) for base, added in found])],
                ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"])

    return documents.select("doc_id", "text").mapInArrow(
        find, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def mask(text: str, spans: list[Span]) -> str:
    """The text with each stretch of personal data replaced by the name of its first kind in angle brackets."""
    parts, at = [], 0
    for start, end, kind in sorted(spans, key=lambda s: (s[0], -s[1])):
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_personal_data(documents: DataFrame, model: SequenceTagger) -> DataFrame:
    """The documents with personal data masked in ``text``; a null text stays null, other columns stay as they are."""
    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _read(batches):
            masked = [mask(text, base + added) for text, (base, added) in zip(texts, detect(texts, model))]
            column = pa.array(masked, batch.schema.field("text").type, mask=np.asarray(batch.column("text").is_null()))
            yield batch.set_column(batch.schema.get_field_index("text"), "text", column)

    return documents.mapInArrow(replace, documents.schema)
