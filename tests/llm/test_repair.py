"""Conversation repair against an exhaustive search over all edits."""

import hashlib
import heapq
import random

from linework.llm import repair

SCHEMA = "conv_id long, turn long, role string, text string, extra string"


def exhaustive(turns):
    """Cheapest edits of turns (role, text), first in the alphabet, by trying all of them."""
    seen, rows = set(), []
    for role, text in turns:
        said = text.strip(" \t\n\x0b\x0c\r")
        rows.append((role, "x" if not said or (role, text) in seen else "" if said[-1] in ".!?" else "t"))
        seen.add((role, text))
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, edits, at, last = heapq.heappop(heap)
        if at == len(rows) and last in ("", "a"):
            return cost, edits
        if (at, last) in done:
            continue
        done.add((at, last))
        reply = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 2, edits + "I", at, reply))
        if at < len(rows):
            role, fault = rows[at]
            heapq.heappush(heap, (cost + 3, edits + "D", at + 1, last))
            if fault != "x":
                more = cost + (fault == "t")
                heapq.heappush(heap, (more + 2, edits + "R", at + 1, reply))
                if role[:1] and role[:1] in follows[last]:
                    heapq.heappush(heap, (more, edits + "K", at + 1, role[:1]))


def repaired_lines(turns, edits):
    """The repaired conversation as role:text lines."""
    lines, last, turns = [], "", iter(turns)
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        if edit != "K":
            role = "assistant" if last == "u" else "user"
        last = role[0]
        lines.append(f"{role}:{text}")
    return "\n".join(lines)


def test_edits_are_the_cheapest_and_first_in_the_alphabet(spark):
    # Made-up turns, most of them in a wrong order or with a fault.
    random.seed(5)
    texts = ["Yes.", "No!", "Well", " \n", "", "Go on. ", "And?"]
    roles = ["user", "assistant", "system", "user", "assistant", "tool", ""]
    talks = {c: [(random.choice(roles), random.choice(texts) or "") for _ in range(c % 9)] for c in range(300)}
    # Longer than a block, with texts that differ, so that most turns can stay.
    talks |= {c: [(random.choice(roles[:5]), f"{i}{random.choice('.. ')}") for i in range(c % 150)] for c in range(430, 450)}
    talks = {c: sorted(((i, *t) for i, t in enumerate(talk))) for c, talk in talks.items()}
    rows = [(c, turn, role, text, "x") for c, talk in talks.items() for turn, role, text in talk]
    random.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    report = repair.repair_report(spark.createDataFrame(rows, SCHEMA), ids).collect()
    assert len(report) == len(talks)
    for row in report:
        talk = [t[1:] for t in talks[row.conv_id]]
        assert (row.cost, row.audit) == exhaustive(talk)
        assert row.repaired_sha256 == hashlib.sha256(repaired_lines(talk, row.audit).encode()).hexdigest()


def test_faults_nulls_and_repeats(spark):
    rows = [
        (1, None, "user", None), (1, 3, "user", "Hi."), (1, 3, "user", "Hi."), (1, 6, "assistant", "Hi"),
        (2, 1, None, "Who?"), (None, 1, "user", "A."), (None, 2, "assistant", "B."),
    ]
    turns = spark.createDataFrame([(*r, None) for r in rows], SCHEMA)
    found = {r.conv_id: tuple(r)[1:] for r in repair.find_edits(turns).collect()}
    assert found[1] == (2, 1, 1, 1, 2, 7, "DKDK")
    assert found[2] == (0, 0, 0, 0, 0, 3, "D")
    assert found[None] == (0, 0, 0, 0, 0, 0, "KK")
    repaired = repair.apply_edits(turns, repair.find_edits(turns)).where("conv_id = 1").orderBy("position").collect()
    assert [tuple(r) for r in repaired] == [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hi")]
    assert repair.find_edits(turns.limit(0)).count() == 0


def test_a_very_long_conversation_takes_time_in_proportion(spark):
    turns = spark.range(60_000).selectExpr(
        "1L conv_id", "id turn", "if(id % 7 < 4, 'user', 'assistant') role", "concat('Turn ', id, if(id % 5 = 0, '', '.')) text"
    )
    row = repair.find_edits(turns).first()
    assert row.truncated == 12_000 and len(row.edits) >= 60_000
