"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  Three letters in a row are
bound into one vector: the first one's vector rotated by two places, times the
second one's rotated by one, times the third one's.  A text's profile is the
sum of its trigrams' vectors, a language's is the sum over its texts, and a
text has the language whose profile has the highest cosine with its own.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.llm.batches import Rows, map_rows, with_columns

UNKNOWN = "und"
#: Characters of a text that are looked at together.
PIECE = 1 << 16


class Profiler:
    """Turns texts into the sums of their trigrams' vectors.

    A letter's vector is drawn from its code point, so all tasks agree on it.
    Upper and lower case are one letter, and everything between words is one gap.
    """

    def __init__(self, dimensions: int, seed: int = 11):
        self.dimensions, self.seed = dimensions, seed
        self.rows = np.full(0x110000, -1, np.int32)  # row of each code point, -1: not met yet
        self.letters: dict[int, int] = {}
        # A letter's vector as the first, second and third of a trigram.
        self.places = np.empty((3, 0, dimensions), np.int8)
        self._add([ord(" ")])

    def _add(self, points) -> None:
        new = []
        for point in points:
            low = chr(point).lower()[0]
            letter = ord(low) if low.isalpha() else ord(" ")
            if letter not in self.letters:
                self.letters[letter] = len(self.letters)
                new.append(np.random.default_rng((self.seed, letter)).choice(np.array([-1, 1], np.int8), self.dimensions))
            self.rows[point] = self.letters[letter]
        if new:
            own = np.array(new)
            self.places = np.concatenate((self.places, [np.roll(own, 2, 1), np.roll(own, 1, 1), own]), 1)

    def vector(self, text: str) -> np.ndarray | None:
        """The text's vector; None without a letter.  Long texts are read in pieces, to bound memory."""
        total, known = np.zeros(self.dimensions), False
        last = np.zeros(1, np.int64)  # one gap between words, and one at each end
        for at in range(0, len(text) + 1, PIECE):
            piece = text[at : at + PIECE] + (" " if at + PIECE > len(text) else "")
            points = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), "<u4")
            letters = self.rows[points]
            if (letters < 0).any():
                self._add(np.unique(points[letters < 0]).tolist())
                letters = self.rows[points]
            known = known or bool(letters.any())
            run = np.concatenate((last, letters))
            run = run[np.append(True, (run[1:] != 0) | (run[:-1] != 0))]
            last = run[-2:]
            total += self._sum(run)
        return total if known else None

    def _sum(self, run: np.ndarray) -> np.ndarray:
        """Sum of the vectors of all trigrams in a run of letters."""
        size, total = len(self.letters), np.zeros(self.dimensions)
        codes, times = np.unique((run[:-2] * size + run[1:-1]) * size + run[2:], return_counts=True)
        for at in range(0, len(codes), 1024):
            part = codes[at : at + 1024]
            bound = self.places[0][part // size**2]
            bound *= self.places[1][part // size % size]
            bound *= self.places[2][part % size]
            total += times[at : at + 1024].astype(np.float32) @ bound.astype(np.float32)
        return total


def learn_profiles(docs: DataFrame, text_col: str, lang_col: str, dimensions: int = 512) -> dict[str, list[float]]:
    """Unit profile of each language over all rows that have a text and a language.

    Each task sends one vector per language that it met, so what reaches the
    driver has the size of the set of languages.
    """

    def work(rows: Rows) -> Rows:
        profiler, totals = Profiler(dimensions), {}
        for text, lang in rows:
            own = profiler.vector(text)
            if own is not None:
                totals[lang] = totals.get(lang, 0) + own
        for lang, total in totals.items():
            yield lang, total.tolist()

    labelled = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    parts = map_rows(labelled.select(text_col, lang_col), work, "lang string, profile array<double>")
    sums = parts.select("lang", F.posexplode("profile")).groupBy("lang", "pos").agg(F.sum("col").alias("x"))
    profiles = sums.groupBy("lang").agg(F.transform(F.array_sort(F.collect_list(F.struct("pos", "x"))), lambda s: s["x"]))
    out = {}
    for lang, values in profiles.orderBy("lang").collect():
        out[lang] = (np.array(values) / (np.linalg.norm(values) or 1)).tolist()
    return out


def identify(docs: DataFrame, profiles: dict[str, list[float]], columns: list[str], text_col: str = "text") -> DataFrame:
    """``columns`` of every row, with ``lang_pred`` and ``score`` (cosine, at least 0).

    Only the text decides.  A null text, or one without a letter, is ``und``
    with score 0, as is every text if no language was learned.  Equal cosines
    give the first language by name.  Repeated rows are answered alike.
    """
    langs = sorted(profiles)
    work = classifier(langs, [profiles[x] for x in langs])
    texts = docs.select(*columns, F.col(text_col).alias("_text"))
    return map_rows(texts, work, with_columns(docs, columns, "lang_pred string, score double"))


def classifier(langs: list[str], profiles: list[list[float]]):
    """Work for rows whose last value is the text: the other values, language and score."""

    def work(rows: Rows) -> Rows:
        known = np.array(profiles)
        profiler = Profiler(known.shape[1] if langs else 1)
        for *others, text in rows:
            own = profiler.vector(text or "")
            if own is None or not langs:
                yield *others, UNKNOWN, 0.0
                continue
            cosines = known @ own / (np.linalg.norm(own) or 1)
            best = int(cosines.argmax())
            yield *others, langs[best], float(min(1.0, max(0.0, cosines[best])))

    return work
