"""Pack training examples into sequences under several limits at once."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge.llm.batches import map_columns, read_table
from churnforge.llm.tokens import CACHED_WORDS, text_encoder, tokenizer_path
from churnforge.session import materialize

SEQUENCE_TOKENS = 2048
#: Most pieces in a sequence.
SEQUENCE_SEGMENTS = 256
#: Examples that are packed together in one task.
GROUP_EXAMPLES = 2_000
#: Fewest ranges of training time that are packed apart, so that two passes over a document are never packed together.
LEAST_RANGES = 8


def fill_bins(demands: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each example and its rank there; ``demands`` has a row for each example and a column for each limit.

    One bin is open at a time. It takes, of all examples that still fit, the one whose demands have
    the largest dot product with what is left of the limits, both as shares of the limits: large
    examples first, and those that use what the bin has most of. The largest example opens the bin. Every demand must fit its limit.
    """
    bins, ranks = np.full(len(demands), -1), np.zeros(len(demands), np.int64)
    alone = np.flatnonzero((demands == limits).any(axis=1))  # nothing else fits beside them
    bins[alone] = np.arange(len(alone))
    order = np.lexsort(demands.T[::-1])[::-1]
    order = order[bins[order] < 0]
    wanted = np.ascontiguousarray(demands[order].T)
    shares, free, number = wanted / limits[:, None], np.ones(len(order), bool), len(alone)
    while free.any():
        best, rank, left = int(free.argmax()), 0, limits.copy()
        while True:
            free[best] = False
            left -= wanted[:, best]
            bins[order[best]], ranks[order[best]] = number, rank
            fits = free.copy()
            for demand, most in zip(wanted, left):
                fits &= demand <= most
            best = int(((left / limits) @ shares * fits).argmax())
            if not fits[best]:
                best = int(fits.argmax())
                if not fits[best]:
                    break
            rank += 1
        number += 1
    return bins, ranks


def pack_examples(examples: DataFrame, limits: dict[str, int], moment: str | None = None) -> DataFrame:
    """``examples`` with ``sequence_id``, and ``offset`` in it by the first of ``limits`` (column to most in a sequence).

    Examples are dealt by their hash into groups of about ``GROUP_EXAMPLES`` that are packed apart, so the
    work grows with the rows and no value gathers them; each group leaves one sequence partly filled.
    With ``moment``, a column that says when in training (0 to 1) an example is due, groups are ranges of it instead,
    and sequences are numbered in training order: by range, and by their examples' mean place within it. Null demands count as 0; a demand over its limit is an error. Repeated rows are packed each.
    """
    examples = materialize(examples)
    groups = examples.count() // GROUP_EXAMPLES + 1
    if moment:
        groups = max(groups, LEAST_RANGES)
    names, most = list(limits), np.array(list(limits.values()), np.int64)

    def fill_in_order(demands: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Many examples may be due at once, so a range is packed in parts of bounded size.
        bins, ranks, first = [], [], 0
        for part in np.array_split(demands, len(demands) // (2 * GROUP_EXAMPLES) + 1):
            own, rank = fill_bins(part, most)
            places = np.bincount(own, np.arange(len(own))) / np.bincount(own)
            bins.append(first + np.argsort(np.argsort(places, kind="stable"))[own])
            ranks.append(rank)
            first += len(places)
        return np.concatenate(bins), np.concatenate(ranks)

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        if moment:
            group = group.sort_values(moment, kind="stable")
        demands = group[names].fillna(0).to_numpy(np.int64)
        if (demands > most).any():
            raise ValueError(f"an example exceeds the limits {limits}")
        bins, ranks = fill_in_order(demands) if moment else fill_bins(demands, most)
        number = group.pop("group_number")
        group = group.assign(sequence_id=number * 2**32 + bins if moment else number + groups * bins).iloc[np.lexsort((ranks, bins))]
        lengths = group[names[0]].fillna(0).astype("int64")
        return group.assign(offset=lengths.groupby(group["sequence_id"]).cumsum() - lengths)

    number = (F.least(F.floor(F.col(moment) * groups), F.lit(groups - 1)).cast("long") if moment
              else F.pmod(F.xxhash64(*examples.columns), F.lit(groups)))
    dealt = examples.withColumn("group_number", number)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in examples.schema)
    return dealt.groupBy("group_number").applyInPandas(pack, f"{fields}, sequence_id long, offset long")


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, length: int = SEQUENCE_TOKENS,
                 moment: str | None = None, plain_names: bool = False, cached_words: int = CACHED_WORDS) -> DataFrame:
    """Pieces of at most ``length`` token ids of every row of ``docs`` (doc_id, text), each document ended by ``end_id``.

    ``start`` is the piece's place in its document, ``ids_crc32`` the checksum of its ids as little-endian unsigned
    32-bit integers, ``doc_tokens`` the document's length. The column named by ``moment`` is kept. With
    ``plain_names``, names of special tokens in a text are ordinary text. A null or empty text has one piece, the end id.
    """

    def start():
        encode, end = text_encoder(tokenizer, plain_names, cached_words), np.array([end_id], "<u4").tobytes()

        def cut(ids, texts, *moments):
            rows = []
            for doc_id, text, *due in zip(ids, texts, *moments):
                tokens = encode(text or "") + end
                rows += [(doc_id, at // 4, len(part) // 4, zlib.crc32(part), len(tokens) // 4, *due)
                         for at in range(0, len(tokens), 4 * length) for part in [tokens[at:at + 4 * length]]]
            return list(zip(*rows))

        return cut

    kept = [moment] if moment else []
    return map_columns(docs.select("doc_id", "text", *kept), start,
                       {"doc_id": "long", "start": "long", "length": "long", "ids_crc32": "long", "doc_tokens": "long",
                        **dict.fromkeys(kept, "double")})


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, moment: str | None = None,
                   plain_names: bool = False, cached_words: int = CACHED_WORDS) -> DataFrame:
    """Sequences of at most ``SEQUENCE_TOKENS`` ids from all of ``docs``: a row for each piece with its place.

    All ids of a document bear loss, so its pieces meet all three limits with the same count. With ``moment``, the
    column that says when in training each document is due, sequences follow that order. Other columns are ignored; rows with a null doc_id and repeated rows are packed like any other.
    """
    pieces = token_pieces(docs, tokenizer, end_id, moment=moment, plain_names=plain_names, cached_words=cached_words).select("*", F.lit(1).alias("segments"), F.col("length").alias("loss_tokens"))
    return pack_examples(pieces, {"length": SEQUENCE_TOKENS, "segments": SEQUENCE_SEGMENTS,
                                  "loss_tokens": SEQUENCE_TOKENS}, moment).drop("segments")


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in training sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"), end_id=1)
