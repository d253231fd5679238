import hashlib
import random
import re
from itertools import groupby

from starhouse.llm.conversations import repair_conversations, repaired_turns

COST = {"D": 4, "I": 3, "K": 0, "R": 3}
NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}


def faults_of(turns: list) -> list:
    seen, faults = set(), []
    for _, role, text in turns:
        solid = re.findall(r"[^\x20\x09-\x0D]", text or "")
        faults.append("blank" if not solid else "duplicate" if (role, text) in seen else "" if solid[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def cheapest(turns: list, faults: list) -> tuple:
    """Least cost, audit and repaired turns by trying every edit at every turn, front to back."""
    best = {"": (0, "", [])}
    for number in range(len(turns) + 1):
        for _ in range(3):
            for last, (cost, audit, out) in list(best.items()):
                wanted = "a" if last == "u" else "u"
                new = (cost + 3, audit + "I", out + [({"a": "assistant", "u": "user"}[wanted], "")])
                best[wanted] = min(best.get(wanted, new), new, key=lambda b: b[:2])
        if number == len(turns):
            break
        (_, role, text), fault = turns[number], faults[number]
        after: dict = {}
        for last, (cost, audit, out) in best.items():
            options = [(last, (cost + 4, audit + "D", out))]
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                if (role or "")[:1] in NEXT[last]:
                    options.append((role[:1], (cost + extra, audit + "K", out + [(role, text)])))
                wanted = "a" if last == "u" else "u"
                options.append((wanted, (cost + 3 + extra, audit + "R", out + [({"a": "assistant", "u": "user"}[wanted], text)])))
            for state, new in options:
                after[state] = min(after.get(state, new), new, key=lambda b: b[:2])
        best = after
    return min((best[last] for last in ("", "a") if last in best), key=lambda b: b[:2])


def expected(conv_id, turns: list) -> tuple:
    faults = faults_of(turns)
    cost, audit, repaired = cheapest(turns, faults)
    numbers = {turn for turn, _, _ in turns if turn is not None}
    initials = [(role or "")[:1] for _, role, _ in turns]
    lines = "\n".join(f"{role}:{text}" for role, text in repaired)
    return (conv_id, max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit, hashlib.sha256(lines.encode()).hexdigest())


def made_up(draw: random.Random, size: int) -> list:
    """Turns made up for the test, with all kinds of faults; turn numbers rise."""
    texts = ["Yes.", "No!", "Why? ", "and then", "", " \n", "Été", "Good.\n", None]
    numbers = sorted(draw.sample(range(2 * size + 1), size))
    return [(number, draw.choice(["system", "user", "user", "assistant", "assistant", "tool", None]),
             draw.choice(texts) if draw.random() < 0.3 else f"Line {number}.") for number in numbers]


def test_small_conversations_match_trying_all_edits(spark, tmp_path):
    draw = random.Random(3)
    talks = {i: made_up(draw, draw.randrange(1, 9)) for i in range(400)}
    talks[1 << 60] = [(None, "user", "Hello."), (3, "assistant", "Hello!")]
    talks[None] = [(1, "user", "Who?"), (2, "assistant", "Me.")]
    talks[500] = [(2, "user", "Again.")] * 3 + [(4, "assistant", "Again.")]
    talks[501] = [(2, "user", "Again")] * 3 + [(4, "assistant", "Again.")]
    rows = [(i, *turn, "x") for i, turns in talks.items() for turn in turns]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edits string").repartition(5)
    want = {expected(i, turns) for i, turns in talks.items()}
    assert {tuple(r) for r in repair_conversations(frame, str(tmp_path / "a")).collect()} == want

    ids = spark.createDataFrame([(7,), (7,), (9999,), (None,)], "conv_id long")
    got = {r.conv_id: tuple(r) for r in repair_conversations(frame, str(tmp_path / "b"), ids).collect()}
    assert got == {7: expected(7, talks[7]), None: expected(None, talks[None]), 9999: (9999, *[0] * 6, "", hashlib.sha256().hexdigest())}
    assert repair_conversations(frame.limit(0), str(tmp_path / "c")).count() == 0


def test_state_is_carried_across_batches(spark, tmp_path):
    draw = random.Random(4)
    talks = {1: made_up(draw, 700), 2: [(0, "user", "Same.")] * 90, 3: made_up(draw, 50)}
    rows = [(i, *turn) for i, turns in talks.items() for turn in turns]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        got = {tuple(r) for r in repair_conversations(frame, str(tmp_path / "a")).collect()}
        turns = repaired_turns(frame, str(tmp_path / "b")).orderBy("conv_id", "position").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == {expected(i, turns) for i, turns in talks.items()}
    for conv_id, group in groupby(turns, lambda r: r.conv_id):
        group = list(group)
        assert [r.position for r in group] == list(range(len(group)))
        assert [(r.role, r.text) for r in group] == cheapest(talks[conv_id], faults_of(talks[conv_id]))[2]
        assert re.fullmatch("s?(ua)+", "".join(r.role[0] for r in group))
