"""Language identification by cross-parsing entropy.

For every language a suffix automaton of sample text knows all of its substrings. A text is parsed
into phrases, each the longest match that starts where the last one ended. A phrase costs as many
bits as it takes to name a place in the sample; the language with the least cost describes the text best.
Texts are read as UTF-8 bytes, so the few symbols of an automaton cover every script.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge.llm.batches import map_columns, read_table

#: Bytes of labelled text that an automaton is built from, for each language.
SAMPLE_BYTES = 40_000
#: Texts are parsed in blocks of so many bytes, many blocks side by side.
BLOCK = 512
PAD = 0


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of each state of the suffix automaton of ``symbols``; state 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in symbols:
        state = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = state
            at = link[at]
        if at >= 0:
            target = moves[at][symbol]
            if length[at] + 1 == length[target]:
                link[state] = target
            else:
                clone = len(moves)
                moves.append(dict(moves[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                while at >= 0 and moves[at].get(symbol) == target:
                    moves[at][symbol] = clone
                    at = link[at]
                link[target] = link[state] = clone
        last = state
    return moves


class LanguageParser:
    """Counts the phrases that texts need in one language, with one table look-up for each byte."""

    def __init__(self, sample: str):
        codes = _codes(sample)[:SAMPLE_BYTES]
        known = np.unique(codes)
        # Symbol 0 pads blocks, the last one stands for bytes that the sample lacks; code -1 is padding.
        self.width = len(known) + 2
        self.symbols = np.full(257, self.width - 1, np.int32)
        self.symbols[known] = np.arange(1, len(known) + 1)
        self.symbols[-1] = PAD
        moves = suffix_automaton(self.symbols[codes].tolist())
        # An entry is 2 * next state, plus 1 if a new phrase begins: the symbol didn't continue the match.
        fresh = np.array([2 * moves[0].get(s, 0) + 1 for s in range(self.width)], np.int32)
        fresh[PAD] = 0
        table = np.tile(fresh, (len(moves), 1))
        for state, out in enumerate(moves):
            for symbol, target in out.items():
                if state and symbol < self.width - 1:
                    table[state, symbol] = 2 * target
        self.table = table.ravel()
        self.phrase_bits = np.log2(len(codes) + 1)

    def phrases(self, blocks: np.ndarray) -> np.ndarray:
        """Phrases of each column of ``blocks`` (bytes, -1 after the end)."""
        symbols = self.symbols[blocks]
        state, count = np.zeros((2, blocks.shape[1]), np.int32)
        for row in symbols:
            entry = self.table[state * self.width + row]
            count += entry & 1
            state = entry >> 1
        return count


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-8", "surrogatepass"), np.uint8)


@lru_cache(maxsize=2)
def _parsers(samples: tuple[tuple[str, str], ...]) -> dict[str, LanguageParser]:
    """Built once in each Python worker; the samples are small, the tables are not."""
    return {lang: LanguageParser(sample) for lang, sample in samples}


def language_samples(labelled: DataFrame, sample_chars: int = SAMPLE_BYTES) -> tuple[tuple[str, str], ...]:
    """(lang, sample text) for each language of ``labelled`` (doc_id, text, lang), from the texts whose hashed id is smallest.

    The driver receives at most 40 pieces of ``sample_chars`` / 40 characters for each language, each from a hashed place
    in its text, so that openings and licences at the head of texts don't fill the sample.
    """
    pieces = 40
    size = sample_chars // pieces
    start = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - size, F.lit(0)) + 1).cast("int") + 1
    rows = (labelled.where("lang is not null and length(text) > 0")
            .select("lang", F.struct(F.xxhash64("doc_id", "text").alias("order"),
                                     F.substring("text", start, F.lit(size)).alias("text")).alias("piece"))
            .groupBy("lang", F.pmod(F.col("piece.order"), F.lit(pieces)).alias("part")).agg(F.min("piece").alias("piece"))
            .select("lang", "part", "piece.text").collect())
    samples: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r["lang"], r["part"])):
        samples.setdefault(row["lang"], []).append(row["text"])
    return tuple((lang, "\n".join(texts)) for lang, texts in samples.items())


def identify_languages(docs: DataFrame, samples: tuple[tuple[str, str], ...]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for each row of ``docs`` (doc_id, text; other columns are ignored).

    Null texts, texts without a letter, and all texts if there are no samples, get ``und`` and 0. The score is 0.5 to 1: the
    runner-up's share of the costs of the best two languages; ties go to the first language by name. Rows with a null
    doc_id and repeated rows are judged like any other.
    """

    def start():
        parsers = _parsers(samples)

        def identify(ids, texts):
            texts = [text if text and parsers and any(map(str.isalpha, text)) else "" for text in texts]
            codes = [_codes(text) for text in texts]
            n_blocks = [-(-len(c) // BLOCK) for c in codes]
            blocks = np.full(sum(n_blocks) * BLOCK, -1, np.int16)
            first = np.concatenate([[0], np.cumsum(n_blocks)])
            for c, at in zip(codes, first):
                blocks[at * BLOCK:at * BLOCK + len(c)] = c
            across = np.ascontiguousarray(blocks.reshape(-1, BLOCK).T)
            counts = [np.concatenate([[0], np.cumsum(p.phrases(across))]) for p in parsers.values()]
            bits = np.array([(c[first[1:]] - c[first[:-1]]) * parser.phrase_bits
                             for c, parser in zip(counts, parsers.values())]).reshape(len(parsers), len(ids))
            langs, found = list(parsers), []
            for text, own in zip(texts, bits.T):
                order = np.argsort(own, kind="stable") if text else []
                if not len(order):
                    found.append(("und", 0.0))
                elif len(order) == 1:
                    found.append((langs[0], 1.0))
                else:
                    best, second = own[order[0]], own[order[1]]
                    found.append((langs[order[0]], float(second / max(1, best + second))))
            return ids, [f[0] for f in found], [f[1] for f in found]

        return identify

    return map_columns(docs.select("doc_id", "text"), start,
                       {"doc_id": "long", "lang_pred": "string", "score": "double"}, rows=1000)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones; the rest is held out."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    samples = language_samples(docs.where(~held_out))
    return identify_languages(docs, samples).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
