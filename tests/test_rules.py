"""Boundary cases of the rules, on small ledgers built by the tests (accounts are made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from conftest import sf_dir
from moneytrail.schema import LEDGER, RISK_SCORES
from moneytrail.sources.tables import read_table, upsert

DAY = dt.datetime(2026, 3, 2, 9, 0)


def ledger(spark, rows):
    """rows: (sender, amount, currency, country, day offset, receiver or None)."""
    out = []
    for i, (acc, amount, cur, country, day, to) in enumerate(rows):
        out.append((f"t{i:05d}", DAY + dt.timedelta(days=day, minutes=i), acc, to or "RCV", Decimal(str(amount)),
                    cur, country, "ONLINE", False))
    return spark.createDataFrame(out, LEDGER)


def days(acc, amounts, cur="PLN", country="PL", same_day=False, start=0):
    return [(acc, a, cur, country, start if same_day else start + i, None) for i, a in enumerate(amounts)]


CASES = {
    "S2": (days("S2", [12000, 12000]), None),
    "S3": (days("S3", [10000, 12000, 14999]), (15, "LOW", "structuring (3 txn, +15)")),
    "SGAP": (days("SGAP", [9999.99, 14999.01, 15000, 12000, 12000]), None),
    "SEUR": (days("SEUR", [12000] * 3, cur="EUR"), None),
    "S9": (days("S9", [12000] * 9), (40, "MEDIUM", "structuring (9 txn, +40)")),
    "H0": (days("H0", [4999.99], cur="USD", country="RU"), (0, "LOW", "high-risk country (5,000, +0)")),
    "HMIX": (days("HMIX", [3000], "USD", "RU") + days("HMIX", [2000], "EUR", "CY", start=1),
             (1, "LOW", "high-risk country (5,000, +1)")),
    "HEVEN": (days("HEVEN", [10000.50], "USD", "IR"), (2, "LOW", "high-risk country (10,000, +2)")),
    "HCAP": (days("HCAP", [250000], "USD", "KP"), (40, "MEDIUM", "high-risk country (250,000, +40)")),
    "V4": (days("V4", [100] * 4, same_day=True), None),
    "V5": ([("V5", 100, "PLN", "PL", 0, "V5")] * 5, (15, "LOW", "velocity (5 txn/day, +15)")),
    "V7": (days("V7", [100] * 7, same_day=True), (20, "LOW", "velocity (7 txn/day, +20)")),
    "B69": (days("B69", [12000] * 8) + days("B69", [145000], "USD", "BY", start=20),
            (69, "MEDIUM", "structuring (8 txn, +40) | high-risk country (145,000, +29)")),
    "B70": (days("B70", [12000] * 8) + days("B70", [150000], "USD", "BY", start=20),
            (70, "HIGH", "structuring (8 txn, +40) | high-risk country (150,000, +30)")),
    "ALL": (days("ALL", [14000] * 8, same_day=True) + days("ALL", [200000], "USD", "RU", start=5),
            (100, "HIGH", "structuring (8 txn, +40) | high-risk country (200,000, +40) | velocity (8 txn/day, +20)")),
    "DOC1": (days("DOC1", [14000] * 5, same_day=True) + days("DOC1", [14000] * 3, same_day=True, start=1),
             (55, "MEDIUM", "structuring (8 txn, +40) | velocity (5 txn/day, +15)")),
    "DOC2": (days("DOC2", [181637], "USD", "RU"), (36, "LOW", "high-risk country (181,637, +36)")),
}


def test_upsert_keeps_replaces_and_adds(spark):
    old = spark.createDataFrame([("A", 1, "LOW", "a"), ("B", 2, "LOW", "b")], RISK_SCORES)
    new = spark.createDataFrame([("B", 50, "MEDIUM", "b2"), ("C", 80, "HIGH", "c")], RISK_SCORES)
    got = {r["account"]: r["score"] for r in upsert(old, new, "account").collect()}
    assert got == {"A": 1, "B": 50, "C": 80}


def test_rolling_velocity_matches_brute_force(spark):
    from conftest import sf_dir
    from moneytrail.operators import alerts
    from moneytrail.sources.tables import read_table

    txns = read_table(spark, sf_dir("odd"), "transfers")
    got = {r["account_from"]: (r["max_window_txn"], r["window_end"]) for r in alerts.rolling_velocity(txns).collect()}
    by_sender = {}
    for r in txns.where("account_from IS NOT NULL AND timestamp IS NOT NULL").select("account_from", "timestamp").collect():
        by_sender.setdefault(r[0], []).append(r[1])
    want = {}
    for acc, times in by_sender.items():
        times.sort()
        best, end, lo = 0, None, 0
        for hi, ts in enumerate(times):
            while ts - times[lo] >= dt.timedelta(hours=24):
                lo += 1
            if hi - lo + 1 > best:
                best, end = hi - lo + 1, ts
        if best > 4:
            want[acc] = (best, end)
    assert got == want


def test_rolling_velocity_sees_bursts_across_midnight(spark):
    rows = [(f"m{i}", dt.datetime(2026, 3, 2, 23, 50 + i), "MID", "X", Decimal("100"), "PLN", "PL", "ATM", False)
            for i in range(3)]
    rows += [(f"n{i}", dt.datetime(2026, 3, 3, 0, 5 + i), "MID", "X", Decimal("100"), "PLN", "PL", "ATM", False)
             for i in range(3)]
    from moneytrail.operators import alerts

    got = alerts.rolling_velocity(spark.createDataFrame(rows, LEDGER)).collect()
    assert [(r["account_from"], r["max_window_txn"]) for r in got] == [("MID", 6)]


def test_rolling_velocity_over_more_than_a_day(spark):
    """One transfer every 10 hours; the one 50 hours earlier has just left the window."""
    from moneytrail.operators import alerts

    start = dt.datetime(2026, 3, 2, 5)
    rows = [(f"s{i}", start + dt.timedelta(hours=10 * i), "SLOW", "X", Decimal("100"), "PLN", "PL", "ATM", False) for i in range(9)]
    got = alerts.rolling_velocity(spark.createDataFrame(rows, LEDGER), hours=50).collect()
    assert [tuple(r) for r in got] == [("SLOW", 5, start + dt.timedelta(hours=40))]
