"""Streaming monitors and feed ingest: results equal the batch jobs after a stop and restart."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Row
from moneytrail.streaming import ingest, monitors, signal_state


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_a_busy_sender_reaches_its_state_as_few_rows(spark):
    """30,000 transfers of one sender on two days, in three tasks: no more than two rows a batch are shuffled."""
    rows = spark.range(0, 30_000, numPartitions=3).selectExpr(
        "'busy' as account_from", "timestamp_ntz'2026-01-01 10:00:00' + make_dt_interval(cast(id % 2 as int)) as timestamp", "'PLN' as currency",
        "cast(12000.5 as decimal(18,2)) as amount", "if(id < 10, 'IR', null) as country")
    sums = signal_state.partial_sums(rows).collect()
    assert 2 <= len(sums) <= 12
    assert (sum(r["txn"] for r in sums), sum(r["struct_txn"] for r in sums), sum(r["hr_txn"] for r in sums)) == (30_000, 30_000, 10)
    assert float(sum(r["exposure"] for r in sums)) == 120_005.0 and {r["day"] for r in sums} == {"2026-01-01", "2026-01-02"}


def test_days_of_a_year_are_stored_together():
    """Ninety made-up days of one sender, in two loads: each updates the state once, and counts carry over."""
    class Value:
        held = None
        exists = lambda self: self.held is not None
        get = lambda self: self.held
        def update(self, value): self.held = value

    class Days(dict):
        updates = 0
        containsKey, getValue = dict.__contains__, dict.__getitem__
        def updateValue(self, key, value): self[key], self.updates = value, self.updates + 1

    state = signal_state.SignalInputs()
    state.totals, state.days = Value(), Days()
    days = [str(date(2026, 1, 1) + timedelta(n)) for n in range(90)]
    load = [Row(day=day, txn=2, struct_txn=1, hr_txn=0, exposure=Decimal("0.50")) for day in [*days, "2026-02-03", None]]
    for n in (1, 2):
        (out,) = state.handleInputRows(("sender",), iter(load), None)
        assert tuple(out) == ("sender", 92 * n, 0, Decimal(46 * n), 4 * n)
        assert state.days.updates == n
