"""Turn documents into fill-in-the-middle examples, so that a model learns to complete text between two parts.

Each text is cut at two places, drawn from a hash of its id, and its middle moves to the end behind marks. Cuts count
units of the text: code points, or matches of a pattern such as words. An index over blocks of the text finds a
unit without counting all those before it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from churnforge.llm.batches import map_rows, read_table

#: Code points in a block of the index, at least; a block ends with a unit.
BLOCK = 4_096


class TextIndex:
    """Where each unit of a text ends, by a Fenwick tree over blocks of the text.

    Node ``n`` of the tree (from 1) holds the sums of units and code points of the blocks from ``n - (n & -n)`` to ``n - 1``. Without
    ``unit``, a pattern, every code point is a unit. Units are the matches from left to right; text between two
    belongs to the one before it, text before the first to the first.
    """

    def __init__(self, text: str, unit: re.Pattern | None = None, block: int = BLOCK):
        self.text, self.unit = text, unit
        sizes = [(0, 0), *(self._matched(block) if unit else
                           ((n, n) for n in (min(block, len(text) - at) for at in range(0, len(text), block))))]
        self.units, self.points = (list(column) for column in zip(*sizes))
        self.size = sum(self.units)
        for node in range(1, len(sizes)):
            if (above := node + (node & -node)) < len(sizes):
                self.units[above] += self.units[node]
                self.points[above] += self.points[node]

    def _ends(self, start: int) -> Iterator[int]:
        """Where the units from ``start`` on end, each with the text up to the next one."""
        matches = self.unit.finditer(self.text, start)
        if next(matches, None):
            yield from (match.start() for match in matches)
            yield len(self.text)

    def _matched(self, block: int) -> Iterator[tuple[int, int]]:
        units, start = 0, 0
        for end in self._ends(0):
            units += 1
            if end - start >= block or end == len(self.text):
                yield units, end - start
                units, start = 0, end

    def end(self, unit: int) -> int:
        """Code points before the end of the first ``unit`` units; the whole text has ``size``."""
        node, left, point = 0, unit, 0
        for step in (1 << bit for bit in reversed(range(len(self.units).bit_length()))):
            if (below := node + step) < len(self.units) and self.units[below] <= left:
                node, left, point = below, left - self.units[below], point + self.points[below]
        if not left or self.unit is None:
            return point + left
        return next(end for rank, end in enumerate(self._ends(point), 1) if rank == left)


@dataclass(frozen=True)
class InfillFormat:
    """Marks before the prefix, suffix and middle; percents of plain texts and, among the others, of suffix-first ones.

    No mark may start with what another, or the same, ends with: the parts could then not be told apart.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"
    plain_percent: int = 10
    suffix_first_percent: int = 20

    def __post_init__(self):
        marks = (self.prefix, self.suffix, self.middle)
        inside = any(not a or a in b for n, a in enumerate(marks) for m, b in enumerate(marks) if n != m)
        if inside or any(a.endswith(b[:n]) for a in marks for b in marks for n in range(1, min(len(a), len(b)))):
            raise ValueError(f"the marks {marks} overlap")

    def join(self, form: str, prefix: str, middle: str, suffix: str) -> str:
        if form == "psm":
            return f"{self.prefix}{prefix}{self.suffix}{suffix}{self.middle}{middle}"
        return f"{self.suffix}{suffix}{self.prefix}{prefix}{self.middle}{middle}"

    def restore(self, output: str, form: str) -> str:
        """The text from which ``output`` was made."""
        if form == "plain":
            return output
        first, second = (self.prefix, self.suffix) if form == "psm" else (self.suffix, self.prefix)
        one, rest = output.removeprefix(first).split(second, 1)
        two, middle = rest.split(self.middle, 1)
        return one + middle + two if form == "psm" else two + middle + one


@dataclass(frozen=True)
class Infill:
    """A text's fill-in-the-middle example; lengths are in code points and None if ``form`` is plain."""

    units: int
    form: str
    output: str
    prefix_chars: int | None = None
    middle_chars: int | None = None


def make_infill(text: str, key: str, marks: InfillFormat, unit: re.Pattern | None = None) -> Infill:
    """Cut ``text`` at two units drawn from the hash of ``key``; texts that are empty or hold a mark stay plain."""
    digest = hashlib.sha256(key.encode()).hexdigest()
    one, two, shape, order = (int(part, 16) for part in re.findall(".{8}", digest[:32]))
    index = TextIndex(text, unit)
    held = any(mark in text for mark in (marks.prefix, marks.suffix, marks.middle))
    if not text or held or shape % 100 >= 100 - marks.plain_percent:
        return Infill(index.size, "plain", text)
    start, end = map(index.end, sorted((one % (index.size + 1), two % (index.size + 1))))
    form = "spm" if order % 100 < marks.suffix_first_percent else "psm"
    return Infill(index.size, form, marks.join(form, text[:start], text[start:end], text[end:]), start, end - start)


def infill_documents(docs: DataFrame, marks: InfillFormat = InfillFormat(), unit: str | None = None, seed: int = 1) -> DataFrame:
    """``doc_id``, ``units``, ``form`` (plain, psm or spm), ``text``, ``prefix_chars`` and ``middle_chars`` for each row of ``docs``.

    ``docs`` has doc_id and text; other columns are ignored. ``text`` is the example; ``marks.restore`` gives the
    original back. Cuts depend on ``seed`` and doc_id alone. Null texts count as empty and stay plain; null doc_ids share
    one draw, repeated rows are treated alike.
    """

    def start():
        pattern = re.compile(unit) if unit else None

        def make(doc_id, text):
            made = make_infill(text or "", f"{seed}:{'' if doc_id is None else doc_id}", marks, pattern)
            return doc_id, made.units, made.form, made.output, made.prefix_chars, made.middle_chars

        return make

    return map_rows(docs.select("doc_id", "text"), start,
                    {"doc_id": "long", "units": "long", "form": "string", "text": "string", "prefix_chars": "long",
                     "middle_chars": "long"}, rows=200)


def check_round_trip(examples: DataFrame, marks: InfillFormat = InfillFormat()) -> DataFrame:
    """``examples`` of ``infill_documents`` with hashes of the example and of the text restored from it, instead of the text."""

    def start():
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        return lambda doc_id, n, form, text, prefix, middle: (
            doc_id, n, form, prefix, middle, digest(text), digest(marks.restore(text, form)))

    return map_rows(examples, start, {"doc_id": "long", "n": "long", "form": "string", "prefix_chars": "long", "middle_chars": "long",
                                      "output_sha256": "string", "restored_sha256": "string"}, rows=200)


def document_infills(spark: SparkSession, folder: str) -> DataFrame:
    """Fill-in-the-middle examples of every document, with proof that each text can be restored."""
    return check_round_trip(infill_documents(read_table(spark, folder, "documents")))
