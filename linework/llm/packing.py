"""Packing of tokenised documents into training sequences of a fixed length.

Bounded-space online best-fit: a task keeps a fixed number of open
sequences.  A piece goes into the one that it leaves the least room in, which
a bitset keyed by free space finds in one step.  When all are open and none
fits, the fullest closes.  Pieces leave as soon as they are placed, so memory
doesn't grow with the data, nothing is shuffled, and a task that is run
again places its documents alike.
"""

from __future__ import annotations

from unicodedata import is_normalized

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.llm.batches import Rows, map_rows


class _Encoder(dict):
    """Maps a run of characters without a blank to its ids, as little-endian 32-bit bytes.

    The tokenizer divides a text at blanks, and a run of letters from what
    follows it, before it looks for tokens.  So a text's ids are those of its
    runs, and the ids of ``Word.`` are those of ``word`` and of ``.``.  Runs
    seen before are looked up; the table is emptied when it is full.
    """

    def __init__(self, path: str, limit: int = 250_000):
        from tokenizers import Tokenizer, pre_tokenizers

        tokenizer = Tokenizer.from_file(path)
        self.encode, self.tokenize, self.limit = tokenizer.encode, tokenizer.model.tokenize, limit
        to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str

        class Letters(dict):
            def __missing__(self, letter: str) -> str:
                self[letter] = shown = to_bytes(letter)[0][0]
                return shown

        self.letters = Letters()

    def __missing__(self, run: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        if run[:-1].isalpha() and run[-1] in ".,":
            ids = self[run[:-1]] + self[run[-1]]
        elif run.isalpha() and "\u03a3" not in run and is_normalized("NFC", run):
            lower = run.lower()
            if lower != run:
                ids = self[lower]
            else:
                word = "".join(map(self.letters.__getitem__, run))
                ids = np.array([t.id for t in self.tokenize(word)], "<u4").tobytes()
        else:
            ids = np.array(self.encode(run, add_special_tokens=False).ids, "<u4").tobytes()
        self[run] = ids
        return ids

    def text(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


class OpenSequences:
    """A bounded set of open sequences; ``place`` gives each piece its spot."""

    def __init__(self, capacity: int, most: int):
        self.capacity, self.most = capacity, most
        self.by_free: dict[int, list[int]] = {}
        self.bits = self.open = self.next = 0

    def _take(self, free: int) -> int:
        bins = self.by_free[free]
        number = bins.pop()
        if not bins:
            del self.by_free[free]
            self.bits ^= 1 << free
        self.open -= 1
        return number

    def place(self, length: int) -> tuple[int, int]:
        """Sequence number and offset of a piece of ``length`` tokens."""
        fitting = self.bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            number = self._take(free)
        else:
            if self.open == self.most:
                self._take((self.bits & -self.bits).bit_length() - 1)
            free, number = self.capacity, self.next
            self.next += 1
        left = free - length
        if left:
            self.by_free.setdefault(left, []).append(number)
            self.bits |= 1 << left
            self.open += 1
        return number, self.capacity - free


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 4096,
    end_id: int = 1,
    open_sequences: int = 2048,
) -> DataFrame:
    """Tokenise ``docs``, end each with ``end_id`` and pack them into sequences.

    Returns one row per piece: ``id``, ``piece`` (from 0), ``start`` (the
    document's ids before it), ``length``, ``ids`` (little-endian unsigned
    32-bit), ``sequence_id`` and ``offset`` (its place there; a sequence has no
    gaps).  Only documents longer than ``capacity`` are cut.  A null or empty
    text is its end id alone.  Rows are taken as they are: a repeated row is
    packed again, and a null id stays null.
    """

    def work(rows: Rows) -> Rows:
        encoder, bins = _Encoder(tokenizer_path), OpenSequences(capacity, open_sequences)
        base = TaskContext.get().partitionId() << 40
        end = np.array([end_id], "<u4").tobytes()
        for key, text in rows:
            ids = encoder.text(text or "") + end
            for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                part = ids[at : at + 4 * capacity]
                number, offset = bins.place(len(part) // 4)
                yield key, piece, at // 4, len(part) // 4, part, base + number, offset

    slim = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = "id long, piece int, start long, length long, ids binary, sequence_id long, offset long"
    return map_rows(slim, work, schema)
