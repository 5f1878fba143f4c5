"""Fingerprints of texts from closed syncmers of words, in SQL functions only.

A run of ``RUN`` words is a closed syncmer if, of the word pairs inside it, one at its edge has the smallest
hash. Whether a run is chosen depends on its own words alone, so an edit elsewhere never changes the anchors
that two texts share. A fingerprint keeps each anchor's hash and position: an anchor that two texts share counts
the less, the farther apart its positions are, so texts with the same passages in another order look less alike.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnforge.llm.batches import read_table

#: Words of an anchor; three pairs of neighbours lie inside it.
RUN = 4
#: A word: a run of up to 16 characters other than white space. Of longer runs, as in scripts without spaces, each
#: character is a word, but for the last 16.
WORD = r"\S{1,16}(?!\S)|\S"
#: A fingerprint keeps the anchors with the smallest hashes: one in ``SHARE``, but at least ``KEPT`` if there are so many.
KEPT = 128
SHARE = 8
#: Bits of an anchor's number that hold its position; its hash lies above them.
POSITION = (1 << 32) - 1
#: Documents in a range of ids that is ordered in one task.
RANGE_DOCUMENTS = 2_000
INFINITY = float("inf")


def with_anchors(df: DataFrame, text: str, anchors: str) -> DataFrame:
    """``df`` with ``anchors``: (position, hash) of every closed syncmer of ``text``, positions in words from 0.

    A short text without a closed syncmer has one anchor, all of it; a null text or one without words has none.
    """
    words, pairs = f"_{anchors}_words", f"_{anchors}_pairs"
    hashed = F.transform(F.regexp_extract_all(F.col(text), F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))
    df = df.withColumn(words, F.coalesce(hashed, F.array().cast("array<bigint>")))
    following = F.slice(F.col(words), 2, F.greatest(F.size(words), F.lit(1)))
    df = df.withColumn(pairs, F.zip_with(words, following, lambda a, b: F.xxhash64(a, b)))
    pair = lambda at: F.get(F.col(pairs), at)
    closed = F.transform(
        F.filter(F.sequence(F.lit(0), F.size(words) - RUN), lambda i: F.least(pair(i), pair(i + 2)) <= pair(i + 1)),
        lambda i: F.struct(i.alias("position"), F.xxhash64(pair(i), pair(i + 2)).alias("hash")))
    whole = F.array(F.struct(F.lit(0).alias("position"), F.xxhash64(F.col(words)).alias("hash")))
    found = F.when(F.size(words) >= RUN, closed).otherwise(F.slice(whole, 1, 0))
    return (df.withColumn(anchors, found).drop(pairs)
            .withColumn(anchors, F.when((F.size(anchors) == 0) & (F.size(words) > 0), whole).otherwise(F.col(anchors))).drop(words))


def with_sketch(df: DataFrame, anchors: str, sketch: str) -> DataFrame:
    """``df`` with ``sketch``: the kept anchors as numbers, hash above position, sorted; each hash at its first position."""
    ordered = f"_{sketch}_ordered"
    numbers = F.transform(F.col(anchors), lambda a: a["hash"].bitwiseAND(F.lit(~POSITION)).bitwiseOR(a["position"].cast("long")))
    df = df.withColumn(ordered, F.sort_array(numbers))
    first = F.filter(F.col(ordered), lambda n, i: (i == 0) | ~same_hash(n, F.get(F.col(ordered), i - 1)))
    df = df.withColumn(ordered, first)
    return df.withColumn(sketch, F.slice(F.col(ordered), 1, F.greatest(F.lit(KEPT), F.ceil(F.size(ordered) / SHARE).cast("int")))).drop(ordered)


def same_hash(a: Column, b: Column) -> Column:
    return F.shiftright(a, 32) == F.shiftright(b, 32)


def as_text(numbers: str) -> Column:
    """16 hexadecimal digits for each anchor: 8 of its hash, 8 of its position."""
    return F.array_join(F.transform(F.col(numbers), lambda n: F.lpad(F.lower(F.hex(n)), 16, "0")), "")


def with_likeness(df: DataFrame, a: str, b: str, likeness: str) -> DataFrame:
    """``df`` with ``likeness``: the share of the anchors of two sketches that both hold, weighted by position.

    Only hashes that neither sketch would have left out are compared. A shared anchor counts fully at equal positions
    and loses the share of the longer text that lies between them. 1 if both sketches are empty, 0 if only one is.
    """
    both = f"_{likeness}_anchors"
    reach = lambda s: F.when(F.size(s) < KEPT, F.lit((1 << 63) - 1)).otherwise(F.element_at(s, -1).bitwiseOR(F.lit(POSITION)))
    df = df.withColumn(both, F.struct(F.sort_array(F.concat(a, b)).alias("all"), F.least(reach(a), reach(b)).alias("reach")))
    df = df.withColumn(both, F.filter(f"{both}.all", lambda n: n <= F.col(f"{both}.reach")))
    place = lambda n: n.bitwiseAND(F.lit(POSITION))
    # Sorted together, the two numbers of a shared hash are neighbours.
    apart = F.filter(F.zip_with(both, F.slice(both, 2, F.greatest(F.size(both), F.lit(1))),
                                lambda m, n: F.when(same_hash(m, n), F.abs(place(m) - place(n)))), lambda d: d.isNotNull())
    span = F.aggregate(both, F.lit(1).cast("long"), lambda most, n: F.greatest(most, place(n)))
    df = df.withColumn(likeness, F.struct(apart.alias("apart"), span.alias("span"), F.size(both).alias("anchors")))
    apart, span, anchors = (F.col(f"{likeness}.{part}") for part in ("apart", "span", "anchors"))
    moved = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: total + d) / span
    return df.withColumn(likeness, F.when(anchors == 0, 1.0).otherwise((F.size(apart) - moved) / (anchors - F.size(apart)))).drop(both)


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``next_text``, that of the next row by descending doc_id; the first row follows the last.

    Rows are ordered within ranges of ids, so no task sees them all. The first rows of each range are
    also sent to the range before it, where its last row needs them. Equal doc_ids are ordered by their text's
    hash; null doc_ids come last.
    """
    rows = docs.select("doc_id", "text", F.coalesce(-F.col("doc_id").cast("double"), F.lit(INFINITY)).alias("rank"))
    found = rows.agg(F.count("*"), F.min("rank")).first()
    parts = found[0] // RANGE_DOCUMENTS + 1
    cuts = rows.where(F.col("rank") < INFINITY).approxQuantile("rank", [n / parts for n in range(1, parts)], 0.2 / parts) if parts > 1 else []
    cuts = sorted({cut for cut in cuts if cut > found[1]})
    ranges = Bucketizer(splits=[-INFINITY, *cuts, INFINITY], inputCol="rank", outputCol="range") if cuts else None
    rows = ranges.transform(rows) if ranges else rows.withColumn("range", F.lit(0.0))
    starts = F.array(*map(F.lit, [found[1], *cuts]))
    guest = F.when(F.get(starts, F.col("range").cast("int")) == F.col("rank"),
                   F.when(F.col("range") == 0, F.struct(F.lit(float(len(cuts))).alias("range"), F.lit(2).alias("guest")))
                   .otherwise(F.struct((F.col("range") - 1).alias("range"), F.lit(1).alias("guest"))))
    own = F.struct(F.col("range"), F.lit(0).alias("guest"))
    placed = rows.select("doc_id", "text", "rank", F.explode(F.array_compact(F.array(own, guest))).alias("place"))
    order = Window.partitionBy("place.range").orderBy("place.guest", "rank", F.desc("doc_id"), F.xxhash64("text"))
    return placed.withColumn("next_text", F.lead("text").over(order)).where("place.guest = 0").select("doc_id", "text", "next_text")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of all ``docs`` (doc_id, text; other columns are ignored) and of an edited copy of each.

    The edited copy has the second half of the text replaced by the start of the next text. ``near_edited`` and
    ``near_next`` are the likeness of the text's fingerprint to the edited copy's and to the next text's. Null texts
    count as empty; the only row of a table is its own next row.
    """
    half = F.floor(F.col("n_chars") / 2).cast("int")
    texts = (with_next_text(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
             .withColumn("n_chars", F.length("text").cast("long"))
             .withColumn("edited", F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half),
                                            F.substring("next_text", F.lit(1), half))))
    made = texts.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "text", "edited", "next_text")
    for name in ("text", "edited", "next_text"):
        made = with_sketch(with_anchors(made, name, "anchors"), "anchors", f"{name}_sketch").drop("anchors", name)
    made = with_likeness(with_likeness(made, "text_sketch", "edited_sketch", "near_edited"), "text_sketch", "next_text_sketch", "near_next")
    return made.select("doc_id", "n_chars", "edited_sha256", as_text("text_sketch").alias("fingerprint"),
                       as_text("edited_sketch").alias("edited_fingerprint"), "near_edited", "near_next")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document, and how well they hold against an edit of half the text."""
    return compare_with_edits(read_table(spark, folder, "documents"))
