import random
import re

import numpy as np

from starhouse.llm import personal_data
from starhouse.llm.jobs import personal_data_spans
from starhouse.llm.sequence_tagger import train_tagger

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    """The patterns as they are defined, without any care for speed."""
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            luhn = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(digits[::-1])) % 10 == 0
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 14 <= len(digits) <= 19 and luhn or kind == "phone" and 10 <= len(digits) <= 15):
                out.append((m.start(), m.end(), kind))
    return sorted(out, key=lambda s: (s[0], personal_data.KINDS.index(s[2])))


def test_patterns_match_their_definition():
    draw = random.Random(4)
    # Invented strings that mix the characters the patterns care about.
    for alphabet in ("a@.-b", "12.+ ", "0123456789 -", "+1()2. 3456789", "a1@. +-é"):
        for _ in range(3_000):
            text = "".join(draw.choice(alphabet) for _ in range(draw.randrange(45)))
            assert personal_data.pattern_spans(text) == plain_spans(text), text
    assert personal_data.pattern_spans("a" * 300_000 + "1" * 300_000) == []


def test_gradient_is_right():
    draw = np.random.default_rng(0)
    codes, tags = draw.integers(0, 9, (3, 7)), draw.integers(0, 3, (3, 7))
    model = train_tagger(codes, tags, 3, hidden=4, embedding=3, steps=5)
    model.parameters = {name: value.astype(np.float64) for name, value in model.parameters.items()}
    _, gradient = model.gradient(codes, tags)
    for name, value in model.parameters.items():
        at = np.unravel_index(np.abs(gradient[name]).argmax(), value.shape)
        value[at] += 1e-5
        above = model.gradient(codes, tags)[0]
        value[at] -= 2e-5
        below = model.gradient(codes, tags)[0]
        value[at] += 1e-5
        assert abs((above - below) / 2e-5 - gradient[name][at]) < 1e-5, name


def test_overlapping_candidates_are_reconciled():
    found = personal_data.reconcile([(0, 10, "phone", 0.9), (5, 20, "card", 1.0), (10, 20, "ip", 0.9), (30, 40, "ip", 1.0)], [(38, 50, "email")])
    assert found == [(0, 10, "phone"), (10, 20, "ip")]


def test_whole_table(spark, small_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    for r in personal_data_spans(spark, small_dir).collect():
        base = [f"{kind}:{start}:{end}" for start, end, kind in plain_spans(texts[r.doc_id])]
        assert set(base) <= set(filter(None, r.spans.split(",")))
        assert r.n_email + r.n_ip + r.n_card + r.n_phone == len(base)


def test_model_finds_held_out_spans(spark, small_dir):
    texts = [r.text for r in spark.read.parquet(f"{small_dir}/../sf0.01/documents.parquet").orderBy("doc_id").collect() if r.text]
    model = train_tagger(*personal_data.labelled_windows(texts[:700]), 5)
    codes, tags = personal_data.labelled_windows(texts[700:], seed=1)
    found, _ = model.decode(codes)
    assert (found[tags > 0] > 0).mean() > 0.9 and (found[tags == 0] > 0).mean() < 0.02


def test_odd_texts(spark):
    rows = [(1, None, 2), (2, "", 2), (3, "call +49 (30) 123-4567 or a.b@c.example", 2), (4, "1" * 100_000, 2)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    model = personal_data.train_detector(frame.limit(0))
    assert {r.doc_id: r.spans for r in personal_data.find_personal_data(frame, model).collect()} == {
        1: "", 2: "", 3: "phone:5:22,email:26:39", 4: ""}
    masked = {r.doc_id: (r.text, r.spans) for r in personal_data.mask_personal_data(frame, model).collect()}
    assert masked[1] == (None, 2) and masked[3] == ("call <phone> or <email>", 2)
