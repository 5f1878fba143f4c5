"""Mix sources to target weights along a curriculum that changes over training.

Every source gets a target number of words. Its weight schedule says how its share of the training
stream changes; integrated, the schedule gives the words that the source has delivered by any
moment, and inverted, the moment at which a word is due. A document is due with one of its words, drawn by a hash, so
that sources of a single document are spread over training too. Documents sorted by that moment are the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnforge.llm.batches import read_table
from churnforge.session import materialize

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: Words to take, as a share of all there are, and most passes over a source.
TOTAL_SHARE = 1.5
MOST_PASSES = 2
#: Relative weight of a source at evenly spaced moments of training, in order of names, repeating:
#: some sources fade out, some come in late.
SCHEDULES = ((1.5, 1.0, 0.5), (1.0, 1.0, 1.0), (0.5, 1.0, 1.5))
#: Running sums of a source are made in so many parts.
PARTS_BITS = 12


def word_count(text: str) -> Column:
    """Runs of characters other than a space, tab or line break; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def due_moment(delivered: Column, schedule: tuple[float, ...]) -> Column:
    """The moment, 0 to 1, at which a source has delivered the share ``delivered`` of its words.

    The schedule is linear between its points, so its integral is quadratic there and the inverse a
    square root.
    """
    step = 1 / (len(schedule) - 1)
    areas = [(a + b) / 2 * step for a, b in zip(schedule, schedule[1:])]
    moment, before = F.lit(1.0), sum(areas)
    for number in reversed(range(len(areas))):
        before -= areas[number]
        a, slope = schedule[number], (schedule[number + 1] - schedule[number]) / step
        rest = F.greatest(delivered * sum(areas) - before, F.lit(0.0))
        # The stable form of the root also holds for a slope of 0.
        inside = 2 * rest / (a + F.sqrt(F.greatest(F.lit(a * a) + 2 * slope * rest, F.lit(0.0))))
        end = (before + areas[number]) / sum(areas)
        moment = F.when(delivered <= end, number * step + F.least(inside, F.lit(step))).otherwise(moment)
    return moment


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source``, ``source_number``, ``source_size`` and ``target`` from rows of source and size, one row for each source.

    Targets share ``TOTAL_SHARE`` of all words by weight. A source whose target would exceed ``MOST_PASSES`` times
    its size stops there and the excess is shared again, until none does. Null is a source of its own, the last.
    """
    weights = F.array(*map(F.lit, WEIGHTS))
    sources = materialize(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("source_number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
        .withColumn("weight", F.element_at(weights, F.col("source_number") % len(WEIGHTS) + 1)))
    cap = MOST_PASSES * F.col("source_size")
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * TOTAL_SHARE
    level, capped = 0.0, -1
    while True:  # the level only rises and each round caps at least one more source
        full = cap <= F.col("weight") * level
        sums = sources.agg(F.sum(F.when(full, cap).otherwise(0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight"))),
                           F.count(F.when(full, 1))).first()
        if sums[2] == capped or not sums[1]:
            break
        level, capped = (total - sums[0]) / sums[1], sums[2]
    return sources.select("source", "source_number", "source_size",
                          F.least(cap.cast("double"), F.col("weight") * level).alias("target"))


def plan_mixture(rows: DataFrame) -> DataFrame:
    """``rows`` (with ``doc_id``, ``source`` and ``size``) with ``source_size``, ``target``, ``taken`` and ``moments``.

    Documents of a source stand in the order of a hash. Whole passes over the source are taken as long
    as the target allows; the last pass ends inside the document that reaches it. ``taken`` is the words taken
    of a document over all passes, ``moments`` when in training (0 to 1) each pass is due. A large source is
    summed up in parts by hash, so no task holds all of it. Null doc_ids and repeated rows count as documents
    of their own; empty documents and sources take no words and have no moments.
    """
    targets = source_targets(rows)
    spread = F.xxhash64(F.lit("mixture"), "doc_id", "size")
    rows = rows.withColumn("spread", spread).withColumn("part", F.shiftrightunsigned("spread", 64 - PARTS_BITS))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
             .withColumn("part_start", F.coalesce(F.sum("part_size").over(earlier), F.lit(0))))
    parts = (parts.alias("p").join(targets.alias("t"), F.col("p.source").eqNullSafe(F.col("t.source")))
             .select(F.col("source_number").alias("_number"), F.col("p.source").alias("_source"), F.col("part").alias("_part"),
                     "part_start", "source_size", "target"))
    joined = rows.join(parts, rows["source"].eqNullSafe(parts["_source"]) & (rows["part"] == parts["_part"]))
    within = Window.partitionBy("_number", "part").orderBy("spread", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("part_start") + F.coalesce(F.sum("size").over(within), F.lit(0))
    joined = joined.withColumn("start", start)
    first_word = [F.col("start") + number * F.col("source_size") for number in range(MOST_PASSES)]
    wanted = F.floor("target")
    taken = sum((F.greatest(F.least(wanted - first, F.col("size")), F.lit(0)) for first in first_word), F.lit(0))
    schedule = F.col("_number") % len(SCHEDULES)
    moments = []
    for number, first in enumerate(first_word):
        draw = F.shiftrightunsigned(F.xxhash64(F.lit(f"word {number}"), "_number", "doc_id", "size"), 11) / 2**53
        delivered = F.try_divide(first + draw * F.least(F.col("size"), wanted - first), F.col("target"))
        due = due_moment(delivered, SCHEDULES[0])
        for number in range(1, len(SCHEDULES)):
            due = F.when(schedule == number, due_moment(delivered, SCHEDULES[number])).otherwise(due)
        moments.append(F.when((first < wanted) & (F.col("size") > 0), due))
    return (joined.withColumn("taken", taken.cast("long")).withColumn("moments", F.array_compact(F.array(*moments)))
            .drop("spread", "part", "part_start", "start", "_source", "_part", "_number"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The training set that the mixture takes from ``docs``, in training order, with the columns of ``docs``
    and ``moment``, when in training (0 to 1) the row is due; it replaces a column of that name.

    A document appears once for each pass that reaches it; the one in which a source's last pass ends stays
    whole. Empty documents are left out: they have no words to take.
    """
    docs = docs.drop("moment")
    rows = docs.select("doc_id", "source", word_count("text").alias("size"), F.struct(*map(_quoted, docs.columns)).alias("row"))
    due = plan_mixture(rows).select("row", F.explode("moments").alias("moment"))
    parts = docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return due.repartitionByRange(int(parts), "moment").sortWithinPartitions("moment").select("row.*", "moment")


def _quoted(name: str) -> Column:
    return F.col(f"`{name}`")


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a training run takes, and when, in training order."""
    sizes = read_table(spark, folder, "documents").select("doc_id", "source", word_count("text").alias("size"))
    return (plan_mixture(materialize(sizes)).select("doc_id", "size", "source_size", "target", "taken", "moments")
            .orderBy(F.get("moments", F.lit(0)).asc_nulls_last(), "doc_id"))
