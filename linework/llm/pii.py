"""Personal data in texts, found by Spark's own expressions.

Patterns propose spans, checks confirm them (Luhn for payment cards, mod 97 for
bank accounts, ranges for addresses), and words just before a span raise its
score or, for kinds that are weak on their own, are needed to keep it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``pattern`` finds spans from left to right, each as long as it can be.
    ``score`` holds without context; a word of ``context`` within the
    ``CONTEXT_CHARS`` characters before the span adds ``CONTEXT_BONUS``.
    """

    name: str
    pattern: str
    score: float
    context: str


#: Characters of a bank account number by country, as registered for ISO 13616.
IBAN_LENGTHS = """
15 NO | 16 BE | 18 DK FI FK FO GL NL SD | 19 MK SI | 20 AT BA EE KZ LT LU MN XK | 21 CH HR LI LV
22 BG BH CR DE GB GE IE ME RS VA | 23 AE GI IL IQ OM SO TL | 24 AD CZ ES MD PK RO SA SE SK TN VG | 25 LY PT ST
26 IS TR | 27 BI DJ FR GR IT MC SM | 28 AL AZ BY CY DO GT HN HU LB NI PL SV | 29 BR EG PS QA UA
30 JO KW MU YE | 31 MT SC | 32 LC | 33 RU
"""


def _iban_pattern() -> str:
    groups = [part.split() for part in IBAN_LENGTHS.replace("\n", "|").split("|") if part.strip()]
    ways = (rf"(?:{'|'.join(lands)})[0-9]{{2}}(?: ?[A-Z0-9]){{{int(length) - 4}}}" for length, *lands in groups)
    return rf"\b(?:{'|'.join(ways)})\b"


# Patterns start where a run of their characters starts, or where the span
# before ended, and never give characters back.  So a long run that is no
# match is read once, not once from each of its characters.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.9, "mail|contact"),
    Kind("ip", r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", 0.6, "ip|host|address|server"),
    Kind("card", r"[0-9](?<![0-9][0-9])(?<![0-9][ -][0-9])(?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])", 0.8, "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", 0.7, "phone|tel|call|mobile"),
    Kind("iban", _iban_pattern(), 0.8, "iban|account|bank"),
    Kind("ssn", r"[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.3, "ssn|social security|tax id"),
)
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
#: Matches whose places are summed up at once.
BLOCK = 256
LEAST_SCORE = 0.5

_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda c: c.cast("int"))
    # Every second digit counts twice, less 9 if that has two digits.
    parts = F.transform(values, lambda x, i: F.when(i % 2 == 0, x).when(x > 4, 2 * x - 9).otherwise(2 * x))
    return F.aggregate(parts, F.lit(0), lambda a, x: a + x) % 10 == 0


def _mod97(iban: Column) -> Column:
    """Whether an account number without blanks passes the ISO 7064 check."""
    moved = F.concat(F.substring(iban, 5, 34), F.substring(iban, 1, 4))
    step = lambda a, c: F.when(c < "A", a * 10 + F.ascii(c) - 48).otherwise(a * 100 + F.ascii(c) - 55) % 97
    return F.aggregate(F.split(moved, ""), F.lit(0), step) == 1


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return _luhn(digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    if kind == "iban":
        return _mod97(F.replace(match, F.lit(" ")))
    return F.lit(True)


def _let(value: Column, use) -> Column:
    """``use(value)``, with the value computed once even if it is used for every element of an array."""
    return F.transform(F.array(value), use)[0]


def _sums(lengths: Column) -> Column:
    """Sums of the first 1, 2, ... values of a short array; each step copies the sums before."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("ends"))
    add = lambda a, x: F.struct((a["at"] + x).alias("at"), F.concat(a["ends"], F.array(a["at"] + x)).alias("ends"))
    return F.aggregate(lengths, start, add, lambda a: a["ends"])


def _running(lengths: Column) -> Column:
    """Sums of the first 1, 2, ... values of an array, by blocks, so that long ones take time in proportion."""

    def whole(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(BLOCK))
        return _let(F.transform(starts, lambda at: _sums(F.slice(values, at, F.lit(BLOCK)))), joined)

    def joined(blocks: Column) -> Column:
        ends = _sums(F.transform(blocks, lambda b: F.coalesce(F.get(b, F.size(b) - 1), F.lit(0))))
        before = lambda all_ends: F.transform(blocks, lambda b, i: _let(
            F.coalesce(F.get(all_ends, i - 1), F.lit(0)), lambda base: F.transform(b, lambda x: x + base)))
        return F.flatten(_let(ends, before))

    return _let(lengths, whole)


def _before(gaps: Column, matches: Column) -> Column:
    """The ``CONTEXT_CHARS`` characters before each match.

    Gap and match by turns make up the text.  No match has under 5 characters, so
    the eight pairs before hold the whole context.
    """
    tail = lambda text: F.right(text, F.lit(CONTEXT_CHARS))
    pairs = F.zip_with(gaps, matches, lambda g, m: tail(F.concat(tail(g), m)))
    near = lambda known: F.transform(gaps, lambda g, i: tail(F.concat(
        F.array_join(F.slice(known, F.greatest(i - 7, F.lit(1)), F.least(i, F.lit(8))), ""), tail(g))))
    return _let(pairs, near)


def find_pii(docs: DataFrame, columns: list[str], text_col: str = "text") -> DataFrame:
    """Personal data in every whole text of ``docs``.

    Returns the named ``columns`` of every row and ``pii``, an array of (start,
    rank, kind, end, score), sorted; ``rank`` is the kind's place in ``KINDS``.
    Places are in code points, the end exclusive.  Spans of a kind don't overlap,
    those of different kinds may.  Null and empty texts have none.  Repeated
    rows are each scanned.
    """
    out = docs.select(*columns, F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    for kind in KINDS:
        out = out.withColumn(f"_{kind.name}", F.regexp_extract_all("_text", F.lit(kind.pattern), F.lit(0)))
    # Texts are only divided at a kind that they hold.
    for kind in KINDS:
        some = F.size(f"_{kind.name}") > 0
        out = out.withColumn(f"_{kind.name}_gaps", F.when(some, F.split("_text", kind.pattern, -1)))
    found = F.concat(*(F.coalesce(_spans(rank, kind), F.array()) for rank, kind in enumerate(KINDS)))
    return out.select(*columns, F.array_sort(found).alias("pii"))


def _spans(rank: int, kind: Kind) -> Column:
    matches = F.col(f"_{kind.name}")
    gaps = F.slice(f"_{kind.name}_gaps", 1, F.size(matches))  # without what follows the last match
    ends = _running(F.zip_with(gaps, matches, lambda g, m: F.length(g) + F.length(m)))
    parts = F.arrays_zip(matches.alias("match"), ends.alias("end"), _before(gaps, matches).alias("before"))
    start = lambda s: s["end"] - F.length(s["match"])
    near = lambda s: F.lower(s["before"]).rlike(rf"\b(?:{kind.context})")
    score = lambda s: F.least(F.lit(1.0), F.lit(kind.score) + F.when(near(s), CONTEXT_BONUS).otherwise(0.0))
    keep = lambda s: _valid(kind.name, s["match"]) & (score(s) >= LEAST_SCORE)
    shown = lambda s: F.struct(
        start(s).alias("start"), F.lit(rank).alias("rank"), F.lit(kind.name).alias("kind"),
        s["end"].alias("end"), score(s).alias("score"),
    )
    return F.transform(F.filter(parts, keep), shown)
