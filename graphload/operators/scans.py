"""Ordered scans per key that stay balanced when one key holds a large share of rows.

A window partitioned by the key would send every row of a hot key to one
task.  Here rows are range-partitioned on (key, order), so a hot key spreads
over several partitions in order.  Each partition computes its part of the
scan; a per-key summary with one row per partition carries the part that
crosses partitions, and is scanned per key over at most as many rows as
there are partitions.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphload.session import checkpoint_root

# The exact sums below run in Python workers, which need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def min_over_later(df: DataFrame, key: str, order: str, value: str, out: str) -> DataFrame:
    """Add `out`: per row, the minimum of `value` over rows of the same `key` with a greater
    `order` (null when there are none).  `(key, order)` must be unique."""
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(parts, F.col(key), F.col(order))
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    # Within a partition: rows of the same key after this one.  The window is partitioned by
    # (partition, key), so a hot key is split across the range partitions.
    later_here = Window.partitionBy("_pid", key).orderBy(F.col(order).desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = ranged.withColumn("_here", F.min(value).over(later_here))
    # Across partitions: each (partition, key) summarised by its minimum; a key's later
    # partitions hold its greater order values.
    summary = ranged.groupBy("_pid", key).agg(F.min(value).alias("_m"))
    later_parts = Window.partitionBy(key).orderBy(F.col("_pid").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select("_pid", key, F.min("_m").over(later_parts).alias("_after"))
    return (
        local.join(carried, ["_pid", key], "left")
        .withColumn(out, F.least(F.col("_here"), F.col("_after")))
        .drop("_pid", "_here", "_after")
    )


def last_known(df: DataFrame, key: str, order: str, value: str, out: str, own: bool = True) -> DataFrame:
    """Add `out`: per row, the `value` of the row of the same `key` with the greatest `order`
    at or before this row's among rows where `value` is set (null when none).  A forward fill
    per key; `(key, order)` must be unique.  Without `own`, the row's own value does not count."""
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(parts, F.col(key), F.col(order))
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    set_rows = F.when(F.col(value).isNotNull(), F.struct(F.col(order).alias("o"), F.col(value).alias("v")))
    upto_here = Window.partitionBy("_pid", key).orderBy(F.col(order)).rowsBetween(Window.unboundedPreceding, 0 if own else -1)
    local = ranged.withColumn("_here", F.max(set_rows).over(upto_here))
    summary = ranged.groupBy("_pid", key).agg(F.max(set_rows).alias("_last"))
    before_parts = Window.partitionBy(key).orderBy(F.col("_pid")).rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select("_pid", key, F.max("_last").over(before_parts).alias("_before"))
    return (
        local.join(carried, ["_pid", key], "left")
        .withColumn(out, F.coalesce(F.col("_here"), F.col("_before")).getField("v"))
        .drop("_pid", "_here", "_before")
    )


#: Every finite double is a whole multiple of 2 to the power of minus this.
FRACTION_BITS = 1074
LAST_STATE = ["pid", "first", "last", "n", "units", "up", "down"]


class ExactSum:
    """A sum of doubles without rounding: values can be taken out again and leave no trace.
    Null and NaN do not count; infinities are counted apart."""

    def __init__(self, units: int = 0, up: int = 0, down: int = 0):
        self.units, self.up, self.down = units, up, down

    def add(self, value: float, sign: int = 1) -> None:
        if value != value:
            return
        if math.isinf(value):
            if value > 0:
                self.up += sign
            else:
                self.down += sign
            return
        above, below = value.as_integer_ratio()
        self.units += sign * (above << (FRACTION_BITS + 1 - below.bit_length()))

    def value(self) -> float:
        if self.up or self.down:
            return math.nan if self.up and self.down else math.inf if self.up else -math.inf
        try:
            return self.units / (1 << FRACTION_BITS)
        except OverflowError:
            return math.copysign(math.inf, self.units)


def running_totals(df: DataFrame, key: str, order: list[str], step: str, added: str, removed: str) -> DataFrame:
    """`df` with `count` and `total`: per row, over the rows of the same `key` up to it in `order`,
    the sum of `step` and the exact sum of `added` less `removed`, rounded once.

    Each range partition is summed up first; one row per partition, for the key that goes on in the
    next one, passes through the driver.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(parts, key, *order).sortWithinPartitions(key, *order)
        .withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    )

    columns = ["_pid", key, step, added, removed]

    def states(pdf, state):
        """(key, count, sum) after each row; the sum is one object that goes on changing."""
        now, n, total = state
        for k, s, a, r in zip(*(pdf[c].tolist() for c in columns[1:])):
            if k != now:
                now, n, total = k, 0, ExactSum()
            n += s
            total.add(a)
            total.add(r, -1)
            yield now, n, total

    def last_state(batches):
        first, state, pid = None, (None, 0, ExactSum()), None
        for pdf in batches:
            for state in states(pdf, state):
                first = state[0] if first is None else first
            pid = int(pdf["_pid"].iloc[-1]) if len(pdf) else pid
        if pid is not None:
            now, n, total = state
            yield pd.DataFrame([(pid, first, now, n, str(total.units), total.up, total.down)], columns=LAST_STATE)

    key_type = ranged.schema[key].dataType.simpleString()
    tails = ranged.select(*columns).mapInPandas(
        last_state, f"pid int, first {key_type}, last {key_type}, n long, units string, up long, down long").collect()
    before, (now, n, total) = {}, (None, 0, (0, 0, 0))
    for t in sorted(tails, key=lambda t: t["pid"]):
        before[t["pid"]] = now, n, total
        goes_on = t["first"] == t["last"] == now
        own = int(t["units"]), t["up"], t["down"]
        now, n, total = t["last"], t["n"] + goes_on * n, tuple(a + goes_on * b for a, b in zip(own, total))

    def totals(batches):
        state = None
        for pdf in batches:
            if len(pdf) and state is None:
                now, n, total = before[int(pdf["_pid"].iloc[0])]
                state = now, n, ExactSum(*total)
            counts, sums = [], []
            for state in states(pdf, state):
                counts.append(state[1])
                sums.append(state[2].value())
            yield pdf.drop(columns="_pid").assign(count=counts, total=sums)

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    return ranged.select(*df.columns, "_pid").mapInPandas(totals, f"{kept}, count long, total double")
