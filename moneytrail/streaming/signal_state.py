"""The inputs of an account's risk score, kept up to date as its transfers arrive.

Every task first sums up what it read per sender and day, so a sender with a
large share of all transfers reaches its state as a few rows.  The state holds
one number for each day of a sender, the days of a year together, and is never
read as a whole: counts only rise, so the busiest day is the busier of the old
one and the days just changed.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from moneytrail.config import DEFAULT, Thresholds
from moneytrail.operators.alerts import is_high_risk, is_structuring
from moneytrail.session import ship_by_value

SUMS = ("txn", "struct_txn", "hr_txn", "exposure")
PARTIAL = "account_from string, day string, txn long, struct_txn long, hr_txn long, exposure decimal(38,2)"
INPUTS = "account_from string, struct_txn long, hr_txn long, exposure decimal(28,2), max_daily long"


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per sender and day of each batch."""
    for batch in batches:
        sums = pa.Table.from_batches([batch]).group_by(["account_from", "day"]).aggregate([(s, "sum") for s in SUMS])
        yield from sums.select(["account_from", "day", *[f"{s}_sum" for s in SUMS]]).rename_columns(["account_from", "day", *SUMS]).to_batches()


class SignalInputs(StatefulProcessor):
    """Adds a sender's new partial sums to its state, and returns its inputs if any has changed."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.totals = handle.getValueState("totals", "struct_txn long, hr_txn long, exposure string, max_daily long")
        self.days = handle.getMapState("days", "year string", "txns string")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        before = self.totals.get() if self.totals.exists() else None
        struct_txn, hr_txn, exposure, busiest = before or (0, 0, "0", 0)
        exposure, new_days = Decimal(exposure), {}
        for part in rows:
            struct_txn += part["struct_txn"]
            hr_txn += part["hr_txn"]
            exposure += part["exposure"]
            if part["day"] is not None:
                year = new_days.setdefault(part["day"][:-6], {})
                year[part["day"][-5:]] = year.get(part["day"][-5:], 0) + part["txn"]
        for year, days in new_days.items():
            known = json.loads(self.days.getValue((year,))[0]) if self.days.containsKey((year,)) else {}
            for day, n in days.items():
                known[day] = known.get(day, 0) + n
                busiest = max(busiest, known[day])
            self.days.updateValue((year,), (json.dumps(known),))
        after = struct_txn, hr_txn, str(exposure), busiest
        if before is None or after != tuple(before):
            self.totals.update(after)
            yield Row(account_from=key[0], struct_txn=struct_txn, hr_txn=hr_txn, exposure=exposure, max_daily=busiest or None)

    def close(self) -> None:
        pass


def partial_sums(transfers: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """What each task's transfers add to their senders' signals, per sender and day."""
    ship_by_value(sys.modules[__name__])
    high_risk = F.coalesce(is_high_risk(t), F.lit(False))
    rows = transfers.where(F.col("account_from").isNotNull()).select(
        "account_from",
        F.to_date("timestamp").cast("string").alias("day"),
        F.lit(1).cast("long").alias("txn"),
        F.coalesce(is_structuring(t), F.lit(False)).cast("long").alias("struct_txn"),
        high_risk.cast("long").alias("hr_txn"),
        F.when(high_risk & F.col("amount").isNotNull(), F.col("amount")).otherwise(0).cast("decimal(38,2)").alias("exposure"),
    )
    return rows.mapInArrow(_sum_up, PARTIAL)


def signal_inputs(stream: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """Per sender, the inputs of its risk signals, again whenever new transfers change one.

    The stream's session must keep its state in RocksDB, as that of ``monitors.rocksdb_session`` does.
    """
    return partial_sums(stream, t).groupBy("account_from").transformWithState(SignalInputs(), INPUTS, "update", "none")
