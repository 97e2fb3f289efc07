"""Document fingerprints that survive edits, from terms of middling rarity.

Terms that very many or very few documents hold say little about a text, so
only those within a band of inverse document frequency are kept: the lexicon.
A fingerprint has a fixed number of parts.  Each draws its own random order of
subsets of the lexicon, every one half as large as the one before, and
hashes the text's sorted terms in the smallest subset that holds any of them.
An edit changes only the parts whose few terms it touches, in short and long
texts alike.

Everything is a Spark expression.  The lexicon is a bit map of fixed size that
the expressions carry as a constant.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = 32

#: Bits of the lexicon's map.  Terms outside the band whose bit is set by another term are kept too.
MAP_BITS = 2**20

#: Everything but ASCII letters and digits and other characters from U+0080 on divides terms.
DIVIDERS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, also where ``body`` loops over it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def terms(text: Column) -> Column:
    """Sorted hashes of the distinct terms of a text; none for null and empty ones."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), DIVIDERS), "")
    return F.array_sort(F.array_distinct(F.transform(words, lambda w: F.shiftrightunsigned(F.xxhash64(w), 2))))


def _word(term: Column) -> Column:
    """Place of the 64-bit word that holds the term's bit in the map."""
    return F.shiftright(term.bitwiseAND(MAP_BITS - 1), 6).cast("int")


def choose_lexicon(docs: DataFrame, text: str = "text", rarest: float = 0.001, commonest: float = 0.03) -> Column:
    """Bit map of the terms that between ``rarest`` and ``commonest`` of the documents hold.

    There are at most (mean distinct terms of a text) / ``rarest`` such terms,
    whatever the number of documents.  They are counted over all documents; the
    map alone, 2**20 bits, reaches the driver.
    """
    total = docs.count()
    counts = docs.select(F.explode(terms(F.col(text))).alias("term")).groupBy("term").count()
    chosen = counts.where(F.col("count").between(rarest * total, commonest * total))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("term").bitwiseAND(63).cast("int"))
    bits = chosen.groupBy(_word(F.col("term")).alias("word")).agg(F.bit_or(bit).alias("bits"))
    words = [0] * (MAP_BITS // 64)
    for row in bits.collect():
        words[row.word] = row.bits
    return F.from_json(F.lit(str(words)), "array<bigint>")


def fingerprint(text: Column, lexicon: Column) -> Column:
    """Fingerprint of a text as an array of ``PARTS`` hashes.

    A text without a term in the lexicon is judged by all its terms; one without
    any term, null and empty texts included, has an empty fingerprint.  Equal
    texts have equal fingerprints.
    """
    has = lambda term: F.getbit(F.get(lexicon, _word(term)), term.bitwiseAND(63).cast("int")) == 1
    kept = lambda found: _let(F.filter(found, has), lambda listed: F.when(F.size(listed) > 0, listed).otherwise(found))

    def part(found: Column, draw: Column) -> Column:
        # The nearer a term's hash comes to the draw, the smaller the subsets that still hold the term.
        nearest = F.array_min(F.transform(found, lambda term: term.bitwiseXOR(draw)))
        size = F.call_function("shiftleft", F.lit(1).cast("long"), (F.floor(F.log2(F.greatest(nearest, F.lit(1)))) + 1).cast("int"))
        return _let(size, lambda size: F.hash(F.filter(found, lambda term: term.bitwiseXOR(draw) < size)))

    draws = F.array(*(F.lit(int.from_bytes(hashlib.sha256(str(n).encode()).digest()[:8]) >> 2) for n in range(PARTS)))
    hashed = lambda found: F.when(F.size(found) > 0, F.transform(draws, lambda draw: part(found, draw)))
    return F.coalesce(_let(_let(terms(text), kept), hashed), F.array().cast("array<int>"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal parts of two fingerprints, 0 to 1; two empty ones are alike."""
    same = F.size(F.filter(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), lambda equal: equal))
    return F.when(F.greatest(F.size(a), F.size(b)) == 0, 1.0).otherwise(same / F.lit(float(PARTS)))


def as_text(parts: Column) -> Column:
    """A fingerprint as text: eight hexadecimal digits a part."""
    return F.array_join(F.transform(parts, lambda p: F.lpad(F.hex(p.bitwiseAND(F.lit(2**32 - 1))), 8, "0")), "")
