"""Benchmark decontamination with a generalised suffix automaton.

The words of all test items form one automaton.  A document's words are
streamed through it; at each word it knows the longest stretch ending there
that some item holds, and so every item window that the document repeats.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.llm.batches import Rows, map_rows, with_columns

#: Bytes other than ASCII letters and digits and parts of other characters divide words.
_SPACED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

#: The same words in a text that is not in bytes.
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")

MEASURES = "n_words long, hits array<int>, n_hit long, longest_hit long, items array<string>"

#: Words of items in one automaton, at most; more items are matched in further passes.
BLOCK_WORDS = 250_000


def words_of(text: bytes) -> list[bytes]:
    """Words of a text: runs of ASCII letters (in lower case), digits and all non-ASCII characters."""
    return text.translate(_SPACED).split()


class Automaton:
    """Suffix automaton over the words of many items, with the windows that end in each state."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.windows: dict[int, dict[int, set[str]]] = {}
        for item, words in items:
            size = min(window, len(words))
            for end, state, matched in self.longest(words):
                if matched >= size:
                    while self.length[self.link[state]] >= size:
                        state = self.link[state]
                    self.windows.setdefault(state, {}).setdefault(size, set()).add(item)
        # The nearest state with windows on the way to shorter stretches.
        self.up = [0] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            link = self.link[state]
            self.up[state] = link if link in self.windows else self.up[link]
        self.shortest = min((size for at in self.windows.values() for size in at), default=0)
        self.vocabulary = {word for _, words in items for word in words}

    def _new(self, length: int, link: int, follow: dict[bytes, int]) -> int:
        self.next.append(follow)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state for what follows ``state`` by ``word``, and nothing longer."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._new(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._new(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def longest(self, words):
        """For each word: its place, and state and length of the longest known stretch ending there."""
        state = matched = 0
        for i, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state, matched = self.next[state][word], matched + 1
            yield i, state, matched

    def hits(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Stretches of ``words`` inside windows, as [start, end), and the items they come from."""
        spans: list[list[int]] = []
        items: set[str] = set()
        if not self.windows or len(words) < self.shortest:
            return spans, items
        known = bytes(map(self.vocabulary.__contains__, words))
        run = b"\1" * self.shortest  # only stretches of known words can hold a window
        start = known.find(run)
        while start >= 0:
            end = known.find(0, start)
            end = len(words) if end < 0 else end
            for i, state, matched in self.longest(words[start:end]):
                while state:
                    for size, where in self.windows.get(state, {}).items():
                        if size <= matched:
                            items |= where
                            first = start + i + 1 - size
                            while spans and spans[-1][1] >= first:
                                first = min(first, spans.pop()[0])
                            spans.append([first, start + i + 1])
                    state = self.up[state]
            start = known.find(run, end)
        return spans, items


def _blocks(items: DataFrame, id_col: str) -> list[list[tuple[str, list[bytes]]]]:
    """The items' words, in blocks of a bounded number of words."""
    blocks, size = [[]], 0
    rows = items.select(F.col(id_col).cast("string"), F.col("text").cast("binary")).where(F.col("text").isNotNull())
    for item, text in rows.toLocalIterator():
        words = words_of(bytes(text))
        if size and size + len(words) > BLOCK_WORDS:
            blocks.append([])
            size = 0
        if words:
            blocks[-1].append((item or "", words))
            size += len(words)
    return blocks


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    columns: list[str],
    text_col: str = "text",
    item_id_col: str = "item_id",
    window: int = 13,
) -> DataFrame:
    """Passages of test items in documents.

    Returns, for every row of ``docs``, its ``columns`` and ``n_words``,
    ``hits`` (stretches of words inside an occurrence of a window, as starts
    and ends by turns), ``n_hit`` (words in them), ``longest_hit`` and ``items``
    (ids, sorted as strings).  A window is ``window`` consecutive words of an
    item, or the whole item if it has fewer.

    Null and blank texts have no words.  Items without words match nothing;
    repeated items and rows are taken as they are.  The items are held in
    memory by blocks of ``BLOCK_WORDS`` words, one pass over ``docs`` each.
    """
    schema = with_columns(docs, columns, "_words binary, " + MEASURES)
    nothing = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema.fields[-5:]]
    found = docs.select(*columns, F.col(text_col).cast("binary").alias("_words"), *nothing)
    blocks = _blocks(items, item_id_col)
    for number, block in enumerate(blocks):
        shared = docs.sparkSession.sparkContext.broadcast(block)
        found = map_rows(found, _matcher(shared, window, number == len(blocks) - 1), schema)
    return found.drop("_words")


def _joined(spans: list[list[int]]) -> list[list[int]]:
    """Sorted stretches, with those that touch made one."""
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def _matcher(shared, window: int, last: bool):
    def work(rows: Rows) -> Rows:
        automaton = Automaton(shared.value, window)
        for *others, text, _, before, _, _, items in rows:
            words = words_of(text or b"")
            spans, found = automaton.hits(words)
            spans = _joined(spans + [list(x) for x in zip((before or [])[::2], (before or [])[1::2])])
            lengths = [end - start for start, end in spans]
            yield (
                *others, None if last else text, len(words), [x for span in spans for x in span],
                sum(lengths), max(lengths, default=0), sorted(found.union(items or [])),
            )

    return work


def is_contaminated(coverage_percent: int = 5, longest: int | None = None):
    """Column: whether hits cover enough of the words, or one of them is too long."""
    covered = (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= coverage_percent * F.col("n_words"))
    return covered if longest is None else covered | (F.col("longest_hit") > longest)


def cut_passages(found: DataFrame, text_col: str = "text", coverage_percent: int = 5, longest: int = 50) -> DataFrame:
    """Rows of :func:`find_passages`, whose columns include the text, with test passages cut out.

    Where hits make up ``coverage_percent`` of the words, all of them go;
    elsewhere only those of more than ``longest`` words.  The rest of the text
    stays as it is, null included, and the measures go.
    """
    measures = [part.split()[0] for part in MEASURES.split(", ")]
    columns = [c for c in found.columns if c not in measures]
    place = columns.index(text_col)

    def work(rows: Rows) -> Rows:
        for *values, hits, covered in rows:
            spans = [s for s in zip(hits[::2], hits[1::2]) if covered or s[1] - s[0] > longest]
            if spans:
                text, out, at = values[place], [], 0
                words = [m.span() for m in _WORD.finditer(text)]
                for start, end in spans:
                    out.append(text[at : words[start][0]])
                    at = words[end - 1][1]
                values[place] = "".join(out) + text[at:]
            yield tuple(values)

    slim = found.select(*columns, F.coalesce("hits", F.array()).alias("_hits"), is_contaminated(coverage_percent).alias("_covered"))
    return map_rows(slim, work, with_columns(found, columns, ""))
