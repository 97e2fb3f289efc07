"""Secrets in texts: fixed forms, and strings too random to be words.

Fixed forms are found by patterns.  For all other long strings the encoding is
inferred (hexadecimal, base 32 or base 64) and three tests ask whether the
string is random in it: chi-squared on the use of the alphabet, runs above and
below its middle, and serial correlation.  A string that passes them still may
be a word by chance, the more so the shorter it is.  So it also gets the
probability that ordinary text mixes classes of characters so often, and
over all strings of the corpus the Benjamini-Hochberg rule picks the cut-off
that keeps the share of false discoveries below a limit.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.llm.batches import Rows, map_rows, with_columns
from linework.session import materialize

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Padding only ends a string, so a value is found without the name before its equals sign.
STRING = re.compile(r"(?=[A-Za-z0-9+/_=-]{20})[A-Za-z0-9+/_-]{14,}(?:={1,6}(?![A-Za-z0-9+/_=-]))?")
LEAST_CHARS = 20

#: Encodings by falling strictness: what their strings look like, and their alphabet.
ENCODINGS = (
    (re.compile(r"[0-9a-f]+|[0-9A-F]+"), "0123456789abcdef"),
    (re.compile(r"[A-Z2-7]+=*"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    (re.compile(r"[A-Za-z0-9+/_-]+=*"), "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
)
#: Share of neighbouring characters of different classes (upper, lower, digit,
#: sign) that identifiers, paths and compound words stay below.
TEXT_CHANGES = 0.2
#: p-values are counted in steps of this part of a power of ten.
STEPS = 8


def _normal_tail(z: float) -> float:
    """Two-sided tail probability of a standard normal value."""
    return math.erfc(abs(z) / math.sqrt(2))


def randomness(string: str) -> float:
    """Smallest p-value of the three tests, times three: low if the string isn't random."""
    alphabet = next((a for form, a in ENCODINGS if form.fullmatch(string)), None)
    if alphabet is None:
        return 0.0
    body = string.rstrip("=").replace("-", "+").replace("_", "/")
    if len(alphabet) == 16:
        body = body.lower()
    values = [alphabet.index(c) for c in body]
    n, k = len(values), len(alphabet)
    # Chi-squared over eight equal parts of the alphabet, Wilson-Hilferty.
    parts = [0] * 8
    for v in values:
        parts[v * 8 // k] += 1
    chi = sum((x - n / 8) ** 2 for x in parts) * 8 / n
    z_chi = ((chi / 7) ** (1 / 3) - (1 - 2 / 63)) / math.sqrt(2 / 63)
    p_chi = math.erfc(z_chi / math.sqrt(2)) / 2
    high = [v >= k // 2 for v in values]
    ones = sum(high)
    runs = 1 + sum(a != b for a, b in zip(high, high[1:]))
    mean = 1 + 2 * ones * (n - ones) / n
    spread = (mean - 1) * (mean - 2) / max(1, n - 1)
    p_runs = _normal_tail((runs - mean) / math.sqrt(spread)) if spread > 0 else 0.0
    middle = sum(values) / n
    around = [v - middle for v in values]
    total = sum(x * x for x in around)
    serial = sum(a * b for a, b in zip(around, around[1:])) / total if total else 1.0
    p_serial = _normal_tail(serial * math.sqrt(n))
    return min(1.0, 3 * min(p_chi, p_runs, p_serial))


def _class(c: str) -> int:
    return 0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3


def chance_as_text(string: str) -> float:
    """How unlikely ordinary text changes its class of characters as often: minus
    the decimal logarithm of a bound on that probability (Chernoff)."""
    classes = [_class(c) for c in string]
    n = len(classes) - 1
    seen, usual = sum(a != b for a, b in zip(classes, classes[1:])) / n, TEXT_CHANGES
    if seen <= usual:
        return 0.0
    unlike = seen * math.log(seen / usual) + (1 - seen) * math.log((1 - seen) / (1 - usual) or 1) if seen < 1 else -math.log(usual)
    return n * unlike / math.log(10)


def find_spans(text: str) -> tuple[list[tuple[int, int, int, int]], int]:
    """Spans as (start, kind, end, level), and the number of long strings looked at.

    ``level`` is 0 for fixed forms, else one more than the string's unlikeness
    as text, in steps."""
    spans = [(m.start(), 0, m.end(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), 1, m.end(), 0) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end(), 0) for m in HEX.finditer(text)]
    fixed = sorted((start, end) for start, _, end, _ in spans)
    at = tried = 0
    for m in STRING.finditer(text):
        if m.end() - m.start() < LEAST_CHARS:
            continue
        tried += 1
        while at < len(fixed) and fixed[at][1] <= m.start():
            at += 1
        known = at < len(fixed) and fixed[at][0] < m.end()
        if not known and randomness(m[0]) >= 0.01:
            spans.append((m.start(), 3, m.end(), 1 + int(STEPS * min(60.0, chance_as_text(m[0])))))
    return sorted(spans), tried


def scan_secrets(
    docs: DataFrame, columns: list[str], text_col: str = "text", false_share: float = 0.001
) -> DataFrame:
    """Find secrets in every text of ``docs``.

    Returns the named ``columns`` of every row and ``secrets``, an array of
    (start, kind, end) in code points, end exclusive, sorted; ``kind`` is a
    place in ``KINDS``.  Of the random strings it keeps those that the
    false-discovery rule keeps at ``false_share`` over all rows.

    Null and empty texts have none.  Repeated rows are each scanned, and count
    each in the rule.
    """
    added = "_starts array<int>, _kinds array<int>, _ends array<int>, _levels array<int>, _tried long"

    def work(rows: Rows) -> Rows:
        for *others, text in rows:
            spans, tried = find_spans(text or "")
            yield *others, *([span[i] for span in spans] for i in range(4)), tried

    found = map_rows(docs.select(*columns, F.col(text_col).alias("_text")), work, with_columns(docs, columns, added))
    found = materialize(found, "secrets")
    least = _least_level(found, false_share)
    spans = F.arrays_zip("_starts", "_kinds", "_ends", "_levels")
    kept = F.filter(spans, lambda s: (s["_kinds"] < 3) | (s["_levels"] >= least))
    named = F.transform(kept, lambda s: F.struct(s["_starts"].alias("start"), s["_kinds"].alias("kind"), s["_ends"].alias("end")))
    return found.select(*columns, named.alias("secrets"))


def _least_level(found: DataFrame, false_share: float) -> int:
    """Benjamini-Hochberg over the counts of each level; there are few levels."""
    tried = found.agg(F.sum("_tried")).first()[0] or 0
    levels = found.select(F.explode("_levels").alias("level")).where("level > 0").groupBy("level").count().collect()
    least, above = 1 << 30, 0
    for level, count in sorted(levels, reverse=True):
        above += count
        if tried * 10 ** (-(level - 1) / STEPS) <= false_share * above:
            least = level
    return least


def redact(found: DataFrame, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """Rows of :func:`scan_secrets` with each secret in the text replaced by ``mark``.

    Secrets that overlap become one mark.  The column ``secrets`` goes."""
    columns = [c for c in found.columns if c != "secrets"]
    place = columns.index(text_col)

    def work(rows: Rows) -> Rows:
        for *values, spans in rows:
            text, out, at = values[place], [], 0
            for span in spans:
                if span["start"] >= at:
                    out += [text[at : span["start"]], mark]
                at = max(at, span["end"])
            if spans:
                values[place] = "".join(out) + text[at:]
            yield tuple(values)

    return map_rows(found, work, with_columns(found, columns, ""))
