"""Near-duplicate documents by HyperMinHash signatures, banding and exact confirmation.

A document's signature has a register for each of several hash functions: the smallest hash of its word
shingles, stored as its count of leading zeros and a few bits of mantissa. (Each register sees the whole set
rather than a share of it, so that short texts fill all of them.) Documents that agree in a band of registers
are candidates; those whose estimated similarity, corrected for chance agreement of the compressed
registers, is far below the threshold are dropped, and all others are confirmed on their full shingle sets.

Equal shingle sets count once. In a band's group of documents only the first is compared with each of the others, so
a group of any size costs as many comparisons as it has members. Where this leaves a group in more than one
component, the links between them are found by comparing parities of the shingle sets, block by block and without loss.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge.llm.batches import map_columns, read_table
from churnforge.llm.components import connected_components
from churnforge.operators.relational import broadcast_if_small
from churnforge.session import materialize

#: A pair at similarity 0.8 shares no band once in 300,000 times, one at 0.85 once in 50 million.
BANDS, BAND_REGISTERS = 24, 4
MANTISSA_BITS = 10
#: Candidates whose estimate lies this far below the threshold are dropped, about five standard errors.
ESTIMATE_MARGIN = 0.2
#: Members of a candidate group that are confirmed in one task, with a copy of the document they are compared with.
CONFIRMED_TOGETHER = 500
#: Bits of the parity of a shingle set, and documents of a band that are compared with as many others in one step.
PARITY_BITS = 2_048
BLOCK_DOCUMENTS = 4_096
#: Most document ids that are broadcast, 8 bytes each.
BROADCAST_IDS = 500_000

_RANDOM = np.random.default_rng(20)
_FACTORS = _RANDOM.integers(1, 1 << 63, BANDS * BAND_REGISTERS, np.uint64) * np.uint64(2) + np.uint64(1)
_PRIMES = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * _PRIMES[0]
    values = (values ^ values >> np.uint64(29)) * _PRIMES[1]
    return values ^ values >> np.uint64(32)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``size`` words; of all words, if there are fewer; empty without any.

    Words are runs of characters other than spaces, tabs and line breaks, with A-Z lower-cased.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = pd.util.hash_array(np.array(words, object), categorize=False)
    size = min(size, len(hashes))
    mixed = np.zeros(len(hashes) - size + 1, np.uint64)
    for place in range(size):
        mixed = _mix(mixed * _PRIMES[2] + hashes[place:place + len(mixed)])
    return np.unique(mixed)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The registers: 6 bits of leading zeros of the smallest hash, then the bits that follow its first one."""
    least = np.empty(len(_FACTORS), np.uint64)
    for number, factor in enumerate(_FACTORS):
        least[number] = (shingles * factor).min()
    zeros = 63 - np.floor(np.log2(np.maximum(least, np.uint64(1)).astype(np.float64))).astype(np.int64)
    zeros = np.clip(zeros, 0, 63)
    mantissa = (least << np.minimum(zeros + 1, 63).astype(np.uint64)) >> np.uint64(64 - MANTISSA_BITS)
    return (zeros << MANTISSA_BITS | mantissa.astype(np.int64)).astype(np.int32)


def similarity_estimate(a: Column, b: Column) -> Column:
    """Share of equal registers, less what compressed registers agree by chance."""
    chance = 2.0 ** -MANTISSA_BITS / 3
    equal = F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    return (equal / (BANDS * BAND_REGISTERS) - chance) / (1 - chance)


def sketch_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_hash`` (equal for equal sets only; null for empty ones), ``registers``, ``bands``, ``parity``."""

    def start():
        def sketch(ids, texts):
            columns = [ids, [], [], [], [], []]
            for text in texts:
                shingles = shingle_set(text, shingle_words)
                columns[1].append(len(shingles))
                if not len(shingles):
                    for column in columns[2:]:
                        column.append(None)
                    continue
                places = _mix(np.arange(len(shingles), dtype=np.uint64))
                whole = [int(x) for x in (shingles.sum(), (_mix(shingles) ^ places).sum())]
                columns[2].append(b"".join(x.to_bytes(8, "little") for x in whole))
                registers = signature(shingles)
                columns[3].append(registers)
                bands = np.arange(BANDS, dtype=np.uint64)
                for register in registers.reshape(BANDS, -1).T:
                    bands = _mix(bands * _PRIMES[2] + register.astype(np.uint64))
                columns[4].append(bands.view(np.int64))
                columns[5].append(parity_bits(shingles))
            return columns

        return sketch

    return map_columns(docs.select("doc_id", "text"), start, {
        "doc_id": "long", "n_shingles": "long", "set_hash": "binary", "registers": "array<int>", "bands": "array<long>", "parity": "binary"})


def confirm_links(docs: DataFrame, pairs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) of doc_ids whose shingle sets have ``percent`` % of their union in common.

    Texts travel to the pairs' first documents. A document with very many partners is sent to several
    groups of them, so each task reads one text after another and keeps the set of one.
    """
    partners = pairs.groupBy("a").agg(F.count("*").alias("partners"))
    part = F.pmod(F.xxhash64("b"), F.floor(F.col("partners") / CONFIRMED_TOGETHER) + 1)
    members = materialize(pairs.join(partners, "a").select("a", part.alias("part"), F.col("b").alias("doc_id")))
    heads = members.select("a", "part", F.col("a").alias("doc_id")).distinct()
    wanted = (members.union(heads).groupBy("doc_id").agg(F.collect_set(F.struct("a", "part")).alias("groups")))
    ids = wanted.select("doc_id")  # if there are few, no other text is shuffled
    docs = docs.select("doc_id", "text").join(broadcast_if_small(ids, BROADCAST_IDS), "doc_id", "left_semi")
    texts = (docs.join(wanted, "doc_id").select("doc_id", "text", F.explode("groups").alias("group"))
             .select("group.a", "group.part", (F.col("doc_id") != F.col("group.a")).alias("member"), "doc_id", "text"))
    count = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_texts = texts.repartition(count, "a", "part").sortWithinPartitions("a", "part", "member", "doc_id")

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = np.empty(0, np.uint64)
        for batch in batches:
            links = []
            for a, member, doc_id, text in zip(*(batch[name] for name in ("a", "member", "doc_id", "text"))):
                shingles = shingle_set(text.as_py(), shingle_words)
                if not member.as_py():
                    first = shingles
                    continue
                both = len(np.intersect1d(first, shingles, assume_unique=True))
                if 100 * both >= percent * (len(first) + len(shingles) - both):
                    links.append((a.as_py(), doc_id.as_py()))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    return sorted_texts.mapInArrow(confirm, "a long, b long")


def parity_bits(shingles: np.ndarray) -> bytes:
    """For each value of the last bits of the hashes, whether an odd number of them has it."""
    odd = np.bincount((shingles % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def pairs_between(components: np.ndarray, sizes: np.ndarray, parities: np.ndarray, sides: np.ndarray, percent: int) -> np.ndarray:
    """Rows (i, j) in different components, and on different sides if there are two, that may be linked.

    The bits in which two parities differ are never more than the shingles that only one of the sets has, so no link is
    lost, and few pairs are left that aren't one.
    """
    left, right = (np.flatnonzero(sides == side) for side in (sides.min(), sides.max()))
    most = (100 - percent) / (100 + percent)
    step, found = max(1, 1_000_000 // (len(right) * parities.shape[1])), []
    for at in range(0, len(left), step):
        rows = left[at:at + step, None]
        apart = np.bitwise_count(parities[rows] ^ parities[right]).sum(axis=2, dtype=np.int64)
        near = (apart <= most * (sizes[rows] + sizes[right]) + 1e-6) & (components[rows] != components[right])
        i, j = np.nonzero(near)
        found.append(np.column_stack([rows[i, 0], right[j]]))
    return np.concatenate(found)


def links_between_components(placed: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that may be linked though they share a band and not a component; no link is missing.

    ``placed`` has band, doc, component, n_shingles and parity. A band's documents are compared in blocks of
    ``BLOCK_DOCUMENTS``, each pair of blocks by itself, so no task has to hold a large group.
    """
    blocks = placed.groupBy("band").agg(F.floor(F.count("*") / BLOCK_DOCUMENTS).alias("last"))
    block = F.pmod(F.xxhash64("doc"), F.col("last") + 1)
    dealt = (placed.join(blocks, "band").withColumn("side", block).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), "last")))
             .select("band", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"),
                     "side", "doc", "component", "n_shingles", "parity"))
    keys = ["band", "low", "high"]
    count = int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in chain(batches, [None]):
            table = pa.Table.from_batches([x for x in (rest, batch) if x is not None]).combine_chunks() if rest or batch else None
            if table is None or not table.num_rows:
                continue
            columns = {name: table[name].to_numpy() for name in table.column_names if name != "parity"}
            parity = np.frombuffer(b"".join(table["parity"].to_pylist()), np.uint64).reshape(table.num_rows, -1)
            ends = np.flatnonzero(np.any([np.diff(columns[key]) != 0 for key in keys], axis=0)) + 1
            ends = [0, *ends, *([table.num_rows] if batch is None else [])]
            links = [np.empty((0, 2), np.int64)]
            for first, end in zip(ends, ends[1:]):
                own = {name: column[first:end] for name, column in columns.items()}
                rows = pairs_between(own["component"], own["n_shingles"], parity[first:end], own["side"], percent)
                links.append(np.sort(own["doc"][rows], axis=1))
            rest = table.slice(ends[-1]).to_batches()[0] if batch is not None else None
            found = np.unique(np.concatenate(links), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    return dealt.repartition(count, *keys).sortWithinPartitions(*keys).mapInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if their sets of ``shingle_words``-word shingles share at least ``percent`` % of
    their union; ``component_id`` is the smallest doc_id that links lead to, and ``kept`` marks the document
    that has it. Null texts and those without words are linked with nothing. Rows with the same doc_id count as
    one document; rows with a null doc_id link nothing and are always kept.
    """
    sketches = materialize(sketch_documents(docs, shingle_words))
    sets = materialize(sketches.where("doc_id is not null and set_hash is not null").groupBy("set_hash")
                       .agg(F.min_by(F.struct("n_shingles", "registers", "parity", "bands"), "doc_id").alias("sketch"), F.min("doc_id").alias("doc")))
    registers = sets.select("doc", "sketch.registers")
    banded = sets.select("doc", F.explode("sketch.bands").alias("band"))
    firsts = banded.groupBy("band").agg(F.min("doc").alias("first"), F.count("*").alias("members")).where("members > 1")
    shared = materialize(banded.join(firsts.select("band", "first"), "band"))
    threshold = percent / 100 - ESTIMATE_MARGIN

    pairs = shared.where("first <> doc").select(F.col("first").alias("a"), F.col("doc").alias("b")).distinct()
    pairs = materialize(pairs.join(registers.select(F.col("doc").alias("a"), F.col("registers").alias("a_registers")), "a")
                        .join(registers.select(F.col("doc").alias("b"), F.col("registers").alias("b_registers")), "b")
                        .where(similarity_estimate(F.col("a_registers"), F.col("b_registers")) >= threshold).select("a", "b"))
    links = materialize(confirm_links(docs, pairs, shingle_words, percent))

    components = connected_components(links)
    placed = (shared.join(components, F.col("doc") == F.col("node"), "left")
              .select("band", "doc", F.coalesce("component", "doc").alias("component")))
    split = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    apart = placed.join(split.select("band"), "band", "left_semi").join(sets.select("doc", "sketch.n_shingles", "sketch.parity"), "doc")
    rest = materialize(links_between_components(apart, percent).join(pairs, ["a", "b"], "left_anti"))
    links = materialize(links.union(confirm_links(docs, rest, shingle_words, percent)))

    found = sets.select("set_hash", "doc").join(connected_components(links), F.col("doc") == F.col("node"), "left")
    found = found.select("set_hash", F.coalesce("component", "doc").alias("component"))
    component = F.coalesce("component", "doc_id")
    return (sketches.select("doc_id", "n_shingles", "set_hash").join(found, "set_hash", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, that of the smallest doc_id, and with all columns.

    Of rows that repeat a kept doc_id the one with the smallest text hash stays; rows with a null doc_id all stay.
    """
    found = near_duplicates(docs, shingle_words, percent).where("doc_id is not null")
    ids = materialize(found.groupBy("doc_id").agg(F.min("kept").alias("kept"), F.count("*").alias("copies"))
                      .where("not kept or copies > 1"))
    others = docs.join(broadcast_if_small(ids.select("doc_id"), BROADCAST_IDS), "doc_id", "left_anti").select(*map(_name, docs.columns))
    repeated = docs.join(ids.where("kept").select("doc_id"), "doc_id", "left_semi")
    first = repeated.groupBy("doc_id").agg(F.min_by(F.struct(*map(_name, docs.columns)), F.xxhash64("text")).alias("row"))
    return others.union(first.select("row.*"))


def _name(column: str) -> Column:
    return F.col(f"`{column}`")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, percent=85)
