"""Repair of the turn structure of conversations.

A sound conversation is an optional system turn followed by user and assistant
turns in alternation, ending with the assistant.  The cheapest edits that make
one sound are found by iterative deepening: a depth-first search that tries
edits in alphabetical order under a cost bound, raised until a path fits, and
that remembers the states from which a budget was too small.  The first path
found is the cheapest, and of equally cheap ones the first in the alphabet.
"""

from __future__ import annotations

import hashlib
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.llm.batches import Rows, map_rows
from linework.session import materialize

DELETE, INSERT, KEEP, REROLE = "DIKR"
SPACE = " \t\n\x0b\x0c\r"
ENDS = (".", "!", "?")

#: What came last in the repaired conversation; it may end after nothing or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
KEPT = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
REPLY = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
ENDINGS = ((0, ""), (4, INSERT * 2), (2, INSERT), (0, ""))

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

#: What a fault means for the edits: nothing, a cost for every edit but deletion, or deletion.
SOUND, CUT_OFF, USELESS = range(3)
BURDEN = {None: SOUND, TRUNCATED: CUT_OFF, BLANK: USELESS, DUPLICATE: USELESS}

#: First letters of the roles that can be kept; the last one stands for all others.
INITIALS = "sua?"

#: Turns searched at once.  Each block is searched for the costs that the block after it leaves.
BLOCK = 32

Turns = tuple[tuple[str, int], ...]


def cheapest_edits(turns: Turns, ahead: tuple[int, ...]) -> list[tuple[int, str]]:
    """Cost and edits for ``turns`` (role initial, fault) after each of the four states.

    ``ahead`` holds the cost of what follows the turns, by the state they end in.
    """
    least = [min(ahead)]
    for _, fault in reversed(turns):
        least.append(least[-1] + (0, 1, 3)[fault])
    least.reverse()
    too_small: dict[tuple[int, int], int] = {}

    def descend(at: int, state: int, budget: int) -> str | None:
        if at == len(turns):
            return "" if ahead[state] <= budget else None
        if budget < least[at] or budget <= too_small.get((at, state), -1):
            return None
        role, fault = turns[at]
        moves = [(DELETE, 3, at + 1, state), (INSERT, 2, at, REPLY[state])]
        if fault != USELESS:
            if (state, role) in KEPT:
                moves.append((KEEP, fault, at + 1, KEPT[state, role]))
            moves.append((REROLE, 2 + fault, at + 1, REPLY[state]))
        for edit, cost, following, then in moves:
            rest = descend(following, then, budget - cost)
            if rest is not None:
                return edit + rest
        too_small[at, state] = budget
        return None

    found = []
    for state in range(4):
        bound = least[0]
        while (edits := descend(0, state, bound)) is None:
            bound += 1
        found.append((bound, edits))
    return found


def edit_conversation(turns: bytearray, searched: dict) -> tuple[int, str]:
    """Cost and edits of a conversation, its turns packed one to a byte.

    Works from the last block to the first.  ``searched`` keeps the results of
    blocks met before.
    """
    ahead, blocks = ENDINGS, []
    for start in reversed(range(0, len(turns), BLOCK)):
        block = bytes(turns[start : start + BLOCK])
        base = min(cost for cost, _ in ahead)
        task = block, tuple(cost - base for cost, _ in ahead)
        if task not in searched:
            if len(searched) > 50_000:
                searched.clear()
            searched[task] = cheapest_edits(tuple((INITIALS[b // 3], b % 3) for b in block), task[1])
        ahead = [(cost + base, edits) for cost, edits in searched[task]]
        blocks.append([edits for _, edits in ahead])
    state, path = NOTHING, []
    for start, choices in zip(range(0, len(turns), BLOCK), reversed(blocks)):
        path.append(choices[state])
        at = start
        for edit in choices[state]:
            state = _after(state, edit, INITIALS[turns[at] // 3] if edit == KEEP else "")
            at += edit != INSERT
    return ahead[NOTHING][0], "".join(path) + ENDINGS[state][1]


def _after(state: int, edit: str, role: str) -> int:
    if edit == DELETE:
        return state
    return KEPT[state, role[:1]] if edit == KEEP else REPLY[state]


def _fault(text: str, repeated: bool) -> str | None:
    said = text.rstrip(SPACE)
    if not said:
        return BLANK
    return DUPLICATE if repeated else None if said.endswith(ENDS) else TRUNCATED


_REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, edits string"
)


def find_edits(turns: DataFrame) -> DataFrame:
    """Faults and cheapest edits of each conversation in ``turns`` (``conv_id``,
    ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``gaps`` (turn numbers missing between the first and
    the last), the number of ``blank``, ``duplicate`` (role and text seen
    earlier) and ``truncated`` turns (no full stop, exclamation or question mark at the end), each turn
    counted under its first fault, ``illegal`` (neighbours whose roles can't
    follow each other), ``cost`` and ``edits``: one letter an edit, D delete,
    I insert an empty turn, K keep, R change the role.

    Turns are ordered by ``turn`` (null first), then role and text, so equal
    numbers have a defined order.  Null roles and texts are empty; a role
    other than system, user or assistant can't be kept.  Conversations without an id are one
    conversation.  An empty table gives none.  A task streams its turns and
    holds some ten bytes for each turn of the conversation at hand.
    """

    def work(rows: Rows) -> Rows:
        searched: dict = {}
        for conversation, group in groupby(rows, key=lambda r: r[0]):
            faults, illegal, packed = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0, None: 0}, 0, bytearray()
            numbers, low, high, before = 0, None, None, None
            for _, turn, role, text, first in group:
                if turn is not None and turn != high:
                    numbers, low, high = numbers + 1, turn if low is None else low, turn
                fault = _fault(text, first != turn or before == (turn, role, text))
                faults[fault] += 1
                illegal += before is not None and before[1][:1] + role[:1] not in ("su", "ua", "au")
                packed.append(3 * (INITIALS.find(role[:1] or "?") % 4) + BURDEN[fault])
                before = turn, role, text
            gaps = high - low + 1 - numbers if numbers else 0
            del faults[None]
            yield conversation, gaps, *faults.values(), illegal, *edit_conversation(packed, searched)

    plain = _plain(turns)
    # The earliest turn of each text is found by an aggregation that combines
    # inside tasks, so no task has to remember the texts of a conversation.
    key = ["conv_id", "role", F.sha2("text", 256).alias("_said")]
    first = plain.groupBy(*key).agg(F.min(F.struct("turn")).alias("_first"))
    first = first.select(F.col("conv_id").alias("_conv"), F.col("role").alias("_role"), "_said", F.col("_first.turn").alias("first"))
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("role") == F.col("_role")) & (F.sha2("text", 256) == F.col("_said"))
    return map_rows(_in_order(plain.join(first, same).select("conv_id", "turn", "role", "text", "first")), work, _REPORT)


def apply_edits(turns: DataFrame, found: DataFrame) -> DataFrame:
    """Repaired conversations: ``conv_id``, ``position`` (from 0), ``role`` and ``text``.

    ``found`` is the result of :func:`find_edits` for the same ``turns``.
    Inserted turns have an empty text.
    """

    def work(rows: Rows) -> Rows:
        for conversation, group in groupby(rows, key=lambda r: r[0]):
            edits, state, position = next(group)[-1], NOTHING, 0
            for edit in edits:
                role, text = ("", "") if edit == INSERT else next(group)[3:5]
                state = _after(state, edit, role)
                if edit != DELETE:
                    yield conversation, position, role if edit == KEEP else ROLES[state], text
                    position += 1

    rows = _plain(turns).select("conv_id", F.lit(1).alias("part"), "turn", "role", "text", F.lit("").alias("edits"))
    # The edits of a conversation come first, then its turns.
    heads = found.select("conv_id", F.lit(0), F.lit(None).cast("long"), F.lit(""), F.lit(""), "edits")
    return map_rows(_in_order(rows.union(heads)), work, "conv_id long, position long, role string, text string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """:func:`find_edits` with the edits as ``audit`` and a hash of each repaired conversation.

    ``conversations`` (``conv_id``) names those expected: one that lost all
    its turns is reported as empty.  The hash is over ``role:text`` lines.
    """

    def work(rows: Rows) -> Rows:
        for conversation, group in groupby(rows, key=lambda r: r[0]):
            digest = hashlib.sha256()
            for _, position, role, text in group:
                digest.update(f"{'\n' if position else ''}{role}:{text}".encode())
            yield conversation, digest.hexdigest()

    found = materialize(find_edits(turns), "conversation_edits")
    hashes = map_rows(_in_order(apply_edits(turns, found)), work, "_hashed long, repaired_sha256 string")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    found = found.withColumnRenamed("conv_id", "_found")
    report = conversations.select(F.col("conv_id").cast("long")).distinct()
    report = report.join(found, F.col("conv_id").eqNullSafe(F.col("_found")), "left")
    return report.join(hashes, F.col("conv_id").eqNullSafe(F.col("_hashed")), "left").select(
        "conv_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in counts), F.coalesce("edits", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"),
    )


def _plain(turns: DataFrame) -> DataFrame:
    text = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), text("role"), text("text"))


def _in_order(rows: DataFrame) -> DataFrame:
    """Whole conversations in one task each, sorted by all columns."""
    return rows.repartition(F.col("conv_id")).sortWithinPartitions(*rows.columns)
