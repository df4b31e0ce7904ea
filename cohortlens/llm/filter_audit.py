"""How quality filters act together: what each removes, repeats or costs at every place in every order.

A filter is the table of the ids that fail it, stored once.  Left semi and left
anti joins with these tables follow every document past the filters: the semi
join finds what a filter would remove, the anti join what survives it.
Documents that meet the same fate are then counted together, so the orders of
the filters are compared on a handful of counts per part, not on documents.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.session import scratch_path


def failing_ids(docs: DataFrame, filters: Mapping[str, Column], *, doc_id: str = "doc_id") -> dict[str, DataFrame]:
    """One stored table of failing ids per filter, from one pass over ``docs``.

    Each filter is a condition that is true where a row fails; null is a pass.
    Rows without an id fail nothing.
    """
    failed = F.array_compact(F.array(*(F.when(fails, F.lit(name)) for name, fails in filters.items())))
    path = scratch_path(docs.sparkSession, "failing-ids")
    rows = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("doc_id"), F.explode(failed).alias("filter"))
    rows.write.partitionBy("filter").parquet(path)
    stored = docs.sparkSession.read.schema("doc_id long, filter string").parquet(path)
    return {name: stored.where(F.col("filter") == name).select("doc_id") for name in filters}


def repeated_text_ids(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The stored ids of documents whose text a smaller id has too; a null text is empty.

    The first id of each text is found by a pre-aggregated minimum, so copies never meet in one task.
    """
    rows = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("doc_id"), F.sha2(F.coalesce(F.col(text), F.lit("")), 256).alias("text"))
    path = scratch_path(docs.sparkSession, "repeated-text-ids")
    rows.select("doc_id").join(rows.groupBy("text").agg(F.min("doc_id").alias("doc_id")), "doc_id", "left_anti").write.parquet(path)
    return docs.sparkSession.read.schema("doc_id long").parquet(path)


def _fates(docs: DataFrame, relations: Mapping[str, DataFrame]) -> DataFrame:
    """Documents counted by ``part`` and ``marks``, the names of the relations that hold their ids."""
    rows = docs.withColumn("marks", F.array().cast("array<string>"))
    for name, ids in relations.items():
        held = rows.join(ids, "doc_id", "left_semi").withColumn("marks", F.array_append("marks", F.lit(name)))
        rows = held.unionByName(rows.join(ids, "doc_id", "left_anti")).checkpoint()
    return rows.groupBy("part", "marks").count()


def audit_filters(docs: DataFrame, failing: Mapping[str, DataFrame], watched: Mapping[str, DataFrame], *, part: str = "source", doc_id: str = "doc_id") -> DataFrame:
    """What each filter does at each step of each order of the filters, per value of ``part``.

    ``failing`` holds each filter's table of ``doc_id``s, ``watched`` tables of
    ids whose loss matters.  One row per ``part``, ``filter_order`` (an array of
    names) and ``step`` (from 1): the ``filter`` of that step, and how many
    documents are ``kept`` after it, ``removed`` by it, ``redundant`` (fail it but
    went earlier) and ``unique_fails`` (fail no other filter); ``lost_<name>``
    counts the removed ones of each watched table, and ``shapley`` those that the
    filter removes over all orders together.

    A null part counts as the empty string.  Every row of ``docs`` counts,
    repeats included; rows without an id fail nothing.  Repeated ids in the other
    tables do no harm.  An empty ``docs`` gives no rows.  All orders are
    listed, so this is for a handful of filters.
    """
    names = list(failing)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"))
    fates = _fates(rows, {**failing, **{f"watched {name}": ids for name, ids in watched.items()}})

    earlier = [(name, [x for x in names if x in chosen]) for name in names for n in range(len(names)) for chosen in itertools.combinations([x for x in names if x != name], n)]
    place = lambda name, before: F.struct(F.lit(name).alias("filter"), F.array(*map(F.lit, before)).cast("array<string>").alias("earlier"))
    placed = fates.select("*", F.inline(F.array(*itertools.starmap(place, earlier))))
    fails, gone = F.array_contains("marks", F.col("filter")), F.arrays_overlap("marks", "earlier")
    alone = F.size(F.array_intersect("marks", F.array(*map(F.lit, names)))) == 1
    total = lambda condition: F.sum(F.when(condition, F.col("count")).otherwise(0))
    figures = placed.groupBy("part", "filter", "earlier").agg(
        total(~fails & ~gone).alias("kept"),
        total(fails & ~gone).alias("removed"),
        total(fails & gone).alias("redundant"),
        total(fails & alone).alias("unique_fails"),
        *(total(fails & ~gone & F.array_contains("marks", f"watched {name}")).alias(f"lost_{name}") for name in watched),
    )
    # So many orders begin with the same filters before this one.
    orders_alike = F.element_at(F.array(*(F.lit(math.factorial(n) * math.factorial(len(names) - 1 - n)) for n in range(len(names)))), F.size("earlier") + 1)
    shares = figures.groupBy("part", "filter").agg(F.sum(F.col("removed") * orders_alike).alias("shapley"))

    steps = docs.sparkSession.createDataFrame(
        [(list(order), i + 1, name, [x for x in names if x in order[:i]]) for order in itertools.permutations(names) for i, name in enumerate(order)],
        "filter_order array<string>, step int, filter string, earlier array<string>",
    )
    return figures.join(shares, ["part", "filter"]).join(steps, ["filter", "earlier"]).select("part", "filter_order", "step", "filter", *figures.columns[3:], "shapley")
