"""Exact nearest vectors by inner product from a bit-sliced index.

Vectors are cut into blocks. A block's index has one bitmap for each bit of each attribute, with one
bit for each of its rows. A query adds the slices, weighted by its own values, with bitwise
full adders: all rows of the block at once, 64 to a machine word. The highest sums are then
found from the most significant slice of the total downward, without computing a score for each row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnforge.llm.batches import map_columns, read_table
from churnforge.session import materialize

#: Vectors in a block of the index, and queries that are answered together.
BLOCK_VECTORS = 8_192
BLOCK_QUERIES = 256
SCALE = 256


def slice_bits(values: np.ndarray) -> np.ndarray:
    """Bitmaps of non-negative ``values`` (rows, attributes): [attribute, bit, word], padded with zero rows."""
    bits = max(1, int(values.max(initial=0)).bit_length())
    planes = (values.T[:, None, :] >> np.arange(bits)[None, :, None] & 1).astype(np.uint8)
    packed = np.packbits(planes, axis=2, bitorder="little")
    return np.pad(packed, ((0, 0), (0, 0), (0, -packed.shape[2] % 8))).view(np.uint64)


def sum_slices(slices: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Bitmaps of sum(weight * attribute) for each query: [bit, query, word]; a negative weight takes its attribute's complement.

    Each bit of the weights adds the slices of one attribute, shifted by that bit, where a query has the bit.
    """
    attributes, bits, words = slices.shape
    top = int(np.abs(weights).sum(axis=1).max(initial=0)).bit_length() + bits
    total = np.zeros((top, len(weights), words), np.uint64)
    ones = ~np.uint64(0)
    for attribute in range(attributes):
        flip = np.where(weights[:, attribute] < 0, ones, np.uint64(0))[:, None]
        size = np.abs(weights[:, attribute])
        for shift in range(int(size.max(initial=0)).bit_length()):
            chosen = np.flatnonzero(size >> shift & 1)
            whole = len(chosen) == len(size)
            carry = np.zeros((len(chosen), words), np.uint64)
            for level in range(shift, top):
                old = total[level] if whole else total[level][chosen]
                if level < shift + bits:
                    added = slices[attribute, level - shift] ^ flip[chosen]
                    half = old ^ added
                    new, carry = half ^ carry, (old & added) | (carry & half)
                else:
                    new, carry = old ^ carry, old & carry
                total[level][chosen] = new
                if level >= shift + bits and not carry.any():
                    break
    return total


def highest_rows(total: np.ndarray, valid: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Bitmaps [query, word] of the rows surely among the ``k`` highest sums, and of those tied at the boundary."""
    sure, tied = np.zeros_like(valid), valid.copy()
    for plane in total[::-1]:
        high = tied & plane
        count = np.bitwise_count(sure | high).sum(axis=1)[:, None]
        sure = np.where(count < k, sure | high, sure)
        tied = np.where(count < k, tied & ~plane, high)
    return sure, tied


def _rows(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def search_block(ids: np.ndarray, slices: np.ndarray, lowest: int, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple]:
    """(query_id, vec_id, score) of the ``k`` highest scores of each query in one block, ties to the smaller vec_id.

    ``ids`` ascend. Sliced values are ``lowest`` below the vectors' own, so that none is negative.
    """
    total = sum_slices(slices, queries)
    inside = np.packbits(np.arange(slices.shape[2] * 64) < len(ids), bitorder="little").view(np.uint64)
    valid = np.tile(inside, (len(queries), 1))
    place = np.minimum(np.searchsorted(ids, query_ids), len(ids) - 1)
    own = np.flatnonzero(ids[place] == query_ids)
    valid[own, place[own] // 64] &= ~(np.uint64(1) << (place[own] % 64).astype(np.uint64))
    sure, tied = highest_rows(total, valid, k)
    # Complemented slices hold 2^bits - 1 - value.
    full = (1 << slices.shape[1]) - 1
    shift = lowest * queries.sum(axis=1) + full * np.minimum(queries, 0).sum(axis=1)
    found = []
    for number, query_id in enumerate(query_ids.tolist()):
        rows = _rows(sure[number])
        rows = np.concatenate([rows, _rows(tied[number])[:k - len(rows)]]).astype(np.int64)
        bits = total[:, number, :][:, rows // 64] >> (rows % 64).astype(np.uint64) & np.uint64(1)
        scores = (bits.astype(np.int64) << np.arange(len(total))[:, None]).sum(axis=0) + shift[number]
        found += [(query_id, int(ids[row]), int(score)) for row, score in zip(rows, scores)]
    return found


def quantised(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` of whole numbers, floor(256 * x); one row for each id.

    Left out are null ids, null vectors and vectors that hold null or non-finite components. Of rows with the same id
    the smallest vector counts. Shorter vectors end in zeros, so that all have the same length.
    """
    number = lambda x: x.cast("double")
    fit = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(number(x)) < float("inf")))
    found = (vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & fit)
            .select("vec_id", F.transform("embedding", lambda x: F.floor(number(x) * SCALE).cast("long")).alias("vector"))
            .groupBy("vec_id").agg(F.min("vector").alias("vector")))
    found = materialize(found)
    width = found.agg(F.max(F.size("vector"))).first()[0] or 0
    zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))
    return found.select("vec_id", F.concat("vector", zeros).alias("vector"))


def build_index(vectors: DataFrame, blocks: int) -> DataFrame:
    """One row for each block of ``vectors`` (vec_id, vector): its ids and bit slices."""

    def index(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("vec_id")
        values = np.array(group["vector"].tolist(), np.int64)
        lowest = int(values.min(initial=0))
        slices = slice_bits(values - lowest)
        return pd.DataFrame({"block": group["block"].iloc[:1], "ids": [group["vec_id"].to_numpy("<i8").tobytes()],
                             "slices": [slices.tobytes()], "attributes": slices.shape[0], "bits": slices.shape[1], "lowest": lowest})

    return (vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).groupBy("block")
            .applyInPandas(index, "block long, ids binary, slices binary, attributes int, bits int, lowest long"))


def search(index: DataFrame, queries: DataFrame, blocks: int, k: int) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: the ``k`` highest inner products of each of ``queries`` (vec_id, vector).

    A query's own id is no candidate. Query blocks meet index blocks one by one, and each pair yields at most
    ``k`` rows for a query.
    """
    batches = queries.count() // BLOCK_QUERIES + 1
    asked = (queries.groupBy(F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(batches)).alias("batch"))
             .agg(F.collect_list(F.struct("vec_id", "vector")).alias("queries"))
             .select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
                     F.col("queries.vec_id").alias("query_ids"), F.flatten("queries.vector").alias("values")))
    # Merged, so that neither side is gathered on the driver, however small its rows are estimated.
    pairs = asked.join(index.hint("merge"), "block").select("ids", "slices", "attributes", "bits", "lowest", "query_ids", "values")

    def start():
        def answer(*columns):
            found = []
            for ids, slices, attributes, bits, lowest, query_ids, values in zip(*columns):
                slices = np.frombuffer(slices, np.uint64).reshape(attributes, bits, -1)
                found += search_block(np.frombuffer(ids, "<i8"), slices, lowest, np.array(query_ids),
                                      np.array(values).reshape(len(query_ids), -1), k)
            return list(zip(*found)) or [[], [], []]

        return answer

    best = map_columns(pairs, start, {"query_id": "long", "vec_id": "long", "score": "long"}, rows=1)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all the others."""
    vectors = quantised(read_table(spark, folder, "embeddings"))
    blocks = vectors.count() // BLOCK_VECTORS + 1
    return search(build_index(vectors, blocks), vectors.where("vec_id % 50 = 0"), blocks, k)
