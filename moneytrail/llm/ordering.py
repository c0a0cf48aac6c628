"""Positions and running sums over sorted tables, however many rows one group has.

A window over a group puts all of its rows into one task.  Here the whole table
is sorted into ranges that cut through large groups; each range sums its own
rows, and what the earlier ranges of a group add up to is carried over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

PART, ROW = "_part", "_row"


def in_order(df: DataFrame, ranges: list[str], then: tuple[str, ...] = (), drop: tuple[str, ...] = ()) -> DataFrame:
    """Store the rows sorted by ``ranges`` and then by ``then``; ``_part`` and ``_row`` tell where each one stands.

    Rows that are equal in ``ranges`` stay in one part, so these columns should tell
    most rows apart.  Columns in ``drop`` serve for sorting only.
    """
    rows = df.repartitionByRange(*ranges).sortWithinPartitions(*ranges, *then).withColumn(ROW, F.monotonically_increasing_id())
    return stored(rows.withColumn(PART, F.shiftright(ROW, 33)).drop(*drop), "in-order")


def running_sums(ordered: DataFrame, group: str, values: dict[str, Column]) -> DataFrame:
    """Add the sum of each value over a group's rows up to and including this one.

    ``ordered`` comes from `in_order`, sorted by ``group`` first.  ``group`` and the
    values must not be null.
    """
    upto = Window.partitionBy(PART, group).orderBy(ROW).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(group).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    totals = ordered.groupBy(group, PART).agg(*[F.sum(v).alias(f"_{name}") for name, v in values.items()])
    carried = totals.select(group, PART, *[F.sum(f"_{name}").over(earlier).alias(f"_{name}") for name in values])
    # Only a group that goes on from the part before has something to carry: at most one row for each part.
    carried = F.broadcast(carried.where(F.col(f"_{next(iter(values))}").isNotNull()))
    sums = {name: F.sum(v).over(upto) for name, v in values.items()}
    rows = ordered.withColumns(sums).join(carried, [group, PART], "left")
    return rows.withColumns({name: F.col(name) + F.coalesce(f"_{name}", F.lit(0)) for name in values}).drop(*[f"_{name}" for name in values])
