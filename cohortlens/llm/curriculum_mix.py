"""Mix sources to target weights, with weights that change while training runs.

A source's words are spread over training by its weight schedule: a line from
its share at the start to its share at the end.  The schedule's integral is the
part of the source's words that training has asked for by a given time, so its
inverse gives each document the time at which its turn comes.  Documents are
then range-sorted by that time.  Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of one source whose running sum one task builds.
STRETCH = 2000


def word_count(text: Column) -> Column:
    """Words parted by ASCII white space; null has none."""
    return F.coalesce(F.size(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")).cast("long") * text.isNotNull().cast("long"), F.lit(0).cast("long"))


def source_targets(sizes: DataFrame, weights: list[float], budget_percent: int, most_repeats: int) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size``, ``target``, ``place``.

    ``weights`` repeat over the sources in code-point order, null last.  The
    budget is shared by weight; a source that would repeat more than
    ``most_repeats`` times is held there and the rest is shared anew.  Sources
    fill up in the order of limit / weight, so one ordered pass finds the level.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    by_fill = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    before, everything = by_fill.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    weighed = (
        per_source.withColumn("place", place)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), F.col("place") % len(weights) + 1))
        .withColumn("limit", F.col("source_size") * most_repeats)
    )
    left = F.sum("source_size").over(everything) * budget_percent / 100 - F.coalesce(F.sum("limit").over(before), F.lit(0))
    levelled = weighed.withColumn("level", left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    fits = F.when(F.col("limit") / F.col("weight") >= F.col("level"), F.col("level"))
    return levelled.withColumn("level", F.max(fits).over(everything)).select(
        "source", "source_size", "place",
        F.least(F.col("limit").cast("double"), F.coalesce(F.col("level") * F.col("weight"), F.col("limit").cast("double"))).alias("target"),
    )


def time_of_demand(part: Column, start: Column, end: Column) -> Column:
    """When a schedule that runs in a line from ``start`` to ``end`` has asked for ``part`` of its words (0 to 1)."""
    whole, slope = (start + end) / 2, end - start
    return F.when(F.abs(slope) < 1e-9, part).otherwise((F.sqrt(start * start + 2 * slope * part * whole) - start) / slope)


def mix_sources(docs: DataFrame, *, weights: list[float], budget_percent: int = 100, most_repeats: int = 2, ramps: list[tuple[float, float]] = ((1.5, 0.5), (0.5, 1.5)), seed: int = 11, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """What a mix takes of each document, and when: one row per row of ``docs``, in training order.

    Columns: ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` (its source's words in the mix), ``taken`` (words taken, repeats
    counted), ``position`` (0 to 1, when its first word is due) and ``positions``
    (the same for every pass that takes words of it).  ``ramps`` repeat over the
    sources and give the schedule's start and end.

    A source is passed through whole as often as its target allows, in a seeded
    order; the last pass ends at the target, within a document if need be.  So a
    source's ``taken`` adds up to its rounded target.  Null is a source of its own.
    Null and empty texts have size 0 and nothing is taken.  Equal rows count one by one.

    Running sums are built per stretch of a source's order, and stretches are
    summed before; no task sees more than a stretch of rows, however large the source.
    """
    order = F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text))
    sizes = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"), order.alias("order")).checkpoint()
    stretches = sizes.count() // STRETCH + 1
    placed = sizes.withColumn("stretch", F.floor((F.col("order") / 2.0**64 + 0.5) * stretches))
    summed = placed.groupBy("source", "stretch").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = summed.select(F.col("source").alias("s"), F.col("stretch").alias("t"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("begin"))
    inside = Window.partitionBy("source", "stretch").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    running = placed.withColumn("upto", F.sum("size").over(inside)).join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("stretch") == F.col("t")))
    targets = source_targets(sizes, list(weights), budget_percent, most_repeats).withColumnRenamed("source", "s")

    asked, first = F.round("target").cast("long"), F.col("begin") + F.col("upto") - F.col("size")
    passes = F.when(F.col("source_size") > 0, F.floor(asked / F.col("source_size"))).otherwise(0)
    rest = asked - passes * F.col("source_size")
    ramp = lambda i: F.element_at(F.array(*(F.lit(float(x[i])) for x in ramps)), F.col("place") % len(ramps) + 1)
    due = lambda words: time_of_demand(F.when(F.col("target") > 0, F.least(F.lit(1.0), words / F.col("target"))).otherwise(1.0), ramp(0), ramp(1)) + F.lit(0.0)
    begun = F.filter(F.transform(F.sequence(F.lit(0).cast("long"), passes.cast("long")), lambda i: i * F.col("source_size") + first), lambda words: (F.col("size") > 0) & (words < asked))
    mixed = running.drop("s").join(targets, F.col("source").eqNullSafe(F.col("s"))).select(
        "doc_id", "source", "size", "source_size", "target",
        (passes * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - first))).cast("long").alias("taken"),
        due(first).alias("position"),
        F.transform(begun, due).alias("positions"),
    )
    return mixed.orderBy("position", "doc_id")
