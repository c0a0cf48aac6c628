"""Typology alerts over the ledger: structuring, high-risk jurisdictions, velocity.

Every alert keys on the sender.  Accounts, currencies and countries compare
exactly as stored, self-transfers count, and rows without a sender are left
out.  The filters are plain column predicates, so Catalyst pushes them into
the Parquet scan; each alert is one partially-aggregated shuffle on its key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneytrail.config import DEFAULT, Thresholds
from moneytrail.functions.running import sums_before


def is_structuring(t: Thresholds = DEFAULT):
    """A PLN transfer inside the inclusive band just under the reporting threshold."""
    return (F.col("currency") == F.lit(t.structuring_currency)) & F.col("amount").between(
        F.lit(t.structuring_low).cast("decimal(18,2)"), F.lit(t.structuring_high).cast("decimal(18,2)")
    )


def is_high_risk(t: Thresholds = DEFAULT):
    return F.col("country").isin(*t.high_risk_countries)


def structuring_alerts(txns: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """Senders with at least ``structuring_min_txn`` structuring transfers, over all history."""
    day = F.to_date("timestamp")
    return (
        txns.where(F.col("account_from").isNotNull() & is_structuring(t))
        .groupBy("account_from")
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            F.sum("amount").alias("total_amount"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            F.min(day).alias("first_date"),
            F.max(day).alias("last_date"),
        )
        .where(F.col("txn_count") >= t.structuring_min_txn)
        .orderBy(F.desc("txn_count"), F.asc("account_from"))
    )


def high_risk_country_alerts(txns: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """Count and total per (sender, country, currency) of transfers to high-risk countries."""
    return (
        txns.where(F.col("account_from").isNotNull() & is_high_risk(t))
        .groupBy("account_from", "country", "currency")
        .agg(F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("total_amount"))
        .orderBy(
            F.desc_nulls_last("total_amount"),
            F.asc("account_from"),
            F.asc("country"),
            F.asc_nulls_first("currency"),
        )
    )


def sender_days(txns: DataFrame) -> DataFrame:
    """Transfers per (sender, calendar day), with amount total and first/last time."""
    return (
        txns.where(F.col("account_from").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("account_from", F.to_date("timestamp").alias("txn_date"))
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            F.sum("amount").alias("total_amount"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
    )


def rules_by_sender(txns: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """Which of the three rules alert on each sender, as booleans."""
    days = (
        txns.where(F.col("account_from").isNotNull())
        .groupBy("account_from", F.to_date("timestamp").alias("txn_date"))
        .agg(F.count_if(is_structuring(t)).alias("near"), F.count_if(is_high_risk(t)).alias("risky"), F.count("timestamp").alias("sent"))
    )
    return days.groupBy("account_from").agg(
        (F.sum("near") >= t.structuring_min_txn).alias("structuring"),
        (F.sum("risky") > 0).alias("high_risk_country"),
        (F.max("sent") > t.velocity_max_per_day).alias("velocity"),
    )


def flagged_review_queue(txns: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """Transfers flagged by staff, with the rules that alert on their sender."""
    rules = ("structuring", "high_risk_country", "velocity")
    found = {r: F.coalesce(r, F.lit(False)) for r in rules}
    queue = txns.where("flagged").select("txn_id", "timestamp", "account_from", "amount", "currency", "country")
    queue = queue.join(rules_by_sender(txns, t), "account_from", "left").withColumns(found)
    return queue.select("txn_id", "timestamp", "account_from", "amount", "currency", "country", *rules,
                        F.expr(" or ".join(rules)).alias("rules_agree"))


def review_agreement(txns: DataFrame, queue: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """Share of flagged transfers whose sender has an alert, and of alerted senders with a flagged transfer: measure, share."""
    alerted = rules_by_sender(txns, t).where("structuring or high_risk_country or velocity")
    seen = queue.select("account_from", F.lit(1.0).alias("seen")).distinct()
    senders = alerted.join(seen, "account_from", "left").agg(F.avg(F.coalesce("seen", F.lit(0.0))).alias("share"))
    flagged = queue.agg(F.avg(F.col("rules_agree").cast("double")).alias("share"))
    return flagged.select(F.lit("flagged_with_alert").alias("measure"), "share").union(
        senders.select(F.lit("alerted_senders_flagged"), "share")
    )


def velocity_alerts(txns: DataFrame, t: Thresholds = DEFAULT, limit: int | None = None) -> DataFrame:
    """The busiest (sender, day) groups above ``velocity_max_per_day`` transfers.

    Top ``velocity_report_limit`` by count, ties by sender then day; the day is
    not output and a sender may appear more than once.
    """
    k = t.velocity_report_limit if limit is None else limit
    return (
        sender_days(txns)
        .where(F.col("txn_count") > t.velocity_max_per_day)
        .orderBy(F.desc("txn_count"), F.asc("account_from"), F.asc("txn_date"))
        .limit(k)
        .select("account_from", "txn_count", "total_amount", "first_ts", "last_ts")
    )


def typology_alerts(txns: DataFrame, t: Thresholds = DEFAULT) -> dict[str, DataFrame]:
    """The three alert tables by name."""
    return {
        "structuring": structuring_alerts(txns, t),
        "high_risk_country": high_risk_country_alerts(txns, t),
        "velocity": velocity_alerts(txns, t),
    }


def combined_alerts(alerts: dict[str, DataFrame], t: Thresholds = DEFAULT) -> DataFrame:
    """One table holding every alert row: alert, sender, country, currency, count, total."""
    s = alerts["structuring"].select(
        F.lit("structuring").alias("alert"),
        "account_from",
        F.lit(None).cast("string").alias("country"),
        F.lit(t.structuring_currency).alias("currency"),
        "txn_count",
        "total_amount",
    )
    h = alerts["high_risk_country"].select(
        F.lit("high_risk_country").alias("alert"), "account_from", "country", "currency", "txn_count", "total_amount"
    )
    v = alerts["velocity"].select(
        F.lit("velocity").alias("alert"),
        "account_from",
        F.lit(None).cast("string").alias("country"),
        F.lit(None).cast("string").alias("currency"),
        "txn_count",
        "total_amount",
    )
    return s.unionByName(h).unionByName(v)


STRUCTURING_ALERTS_SQL = """
SELECT account_from, COUNT(*) AS txn_count, SUM(amount) AS total_amount,
       MIN(amount) AS min_amount, MAX(amount) AS max_amount,
       MIN(CAST("timestamp" AS DATE)) AS first_date, MAX(CAST("timestamp" AS DATE)) AS last_date
FROM transfers
WHERE account_from IS NOT NULL AND currency = 'PLN' AND amount BETWEEN 10000.00 AND 14999.00
GROUP BY account_from
HAVING COUNT(*) >= 3
ORDER BY txn_count DESC, account_from
"""

HIGH_RISK_COUNTRY_ALERTS_SQL = """
SELECT account_from, country, currency, COUNT(*) AS txn_count, SUM(amount) AS total_amount
FROM transfers
WHERE account_from IS NOT NULL AND country IN ('IR', 'KP', 'RU', 'BY', 'CY')
GROUP BY account_from, country, currency
ORDER BY total_amount DESC NULLS LAST, account_from, country, currency NULLS FIRST
"""

VELOCITY_ALERTS_SQL = """
SELECT account_from, txn_count, total_amount, first_ts, last_ts FROM (
  SELECT account_from, CAST("timestamp" AS DATE) AS d, COUNT(*) AS txn_count, SUM(amount) AS total_amount,
         MIN("timestamp") AS first_ts, MAX("timestamp") AS last_ts
  FROM transfers
  WHERE account_from IS NOT NULL AND "timestamp" IS NOT NULL
  GROUP BY account_from, CAST("timestamp" AS DATE)
  HAVING COUNT(*) > 4
  ORDER BY txn_count DESC, account_from, d
  LIMIT 10
) ORDER BY txn_count DESC, account_from, first_ts
"""

TYPOLOGY_ALERT_RUN_SQL = f"""
SELECT 'structuring' AS alert, account_from, CAST(NULL AS VARCHAR) AS country, 'PLN' AS currency,
       txn_count, total_amount FROM ({STRUCTURING_ALERTS_SQL})
UNION ALL
SELECT 'high_risk_country', account_from, country, currency, txn_count, total_amount
FROM ({HIGH_RISK_COUNTRY_ALERTS_SQL})
UNION ALL
SELECT 'velocity', account_from, NULL, NULL, txn_count, total_amount FROM ({VELOCITY_ALERTS_SQL})
"""


def rolling_velocity(txns: DataFrame, hours: int = 24, t: Thresholds = DEFAULT) -> DataFrame:
    """Most transfers each sender made within any rolling ``hours`` window.

    The calendar-day rule splits a burst that crosses midnight; this counts, for
    every transfer, the sender's transfers in the ``hours`` up to and including
    it.  A transfer raises the count at its own time and lowers it when it leaves
    the window, so counts are running sums: work grows with the number of
    transfers, not with how many share a window, and no task needs more than one
    day of one sender.  Returns senders whose best window holds more than
    ``velocity_max_per_day`` transfers, with the window's end (the earliest such
    end on ties).
    """
    if hours <= 0:
        raise ValueError("hours must be positive")
    epoch = F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz")
    base = txns.where(F.col("account_from").isNotNull() & F.col("timestamp").isNotNull()).select(
        "account_from", F.timestamp_diff("MICROSECOND", epoch, F.col("timestamp")).alias("_us")
    )
    enters = base.select("account_from", "_us", F.lit(1).alias("change"), F.lit(True).alias("enters"))
    leaves = base.select("account_from", F.col("_us") + F.lit(hours * 3_600_000_000), F.lit(-1), F.lit(False))
    changes = enters.union(leaves).groupBy("account_from", "_us").agg(F.sum("change").alias("change"), F.max("enters").alias("enters"))
    changes = changes.withColumn("day", F.floor(F.col("_us") / 86_400_000_000))
    counted = sums_before(changes, "account_from", "day", "_us", {"before": F.col("change")})
    counted = counted.where("enters").withColumn("in_window", F.col("before") + F.col("change"))
    best = counted.groupBy("account_from").agg(
        F.max(F.struct("in_window", (-F.col("_us")).alias("neg_us"))).alias("b")
    )
    return best.select(
        "account_from",
        F.col("b.in_window").alias("max_window_txn"),
        F.timestamp_add("MICROSECOND", -F.col("b.neg_us"), epoch).alias("window_end"),
    ).where(F.col("max_window_txn") > t.velocity_max_per_day)


VELOCITY_ROLLING_24H_SQL = """
WITH w AS (
  SELECT account_from, "timestamp" AS ts,
         COUNT(*) OVER (PARTITION BY account_from ORDER BY "timestamp"
                        RANGE BETWEEN INTERVAL '86399999999 microseconds' PRECEDING AND CURRENT ROW) AS c
  FROM transfers WHERE account_from IS NOT NULL AND "timestamp" IS NOT NULL
), best AS (SELECT account_from, MAX(c) AS m FROM w GROUP BY account_from)
SELECT b.account_from, b.m AS max_window_txn, MIN(w.ts) AS window_end
FROM best b JOIN w ON w.account_from = b.account_from AND w.c = b.m
WHERE b.m > 4
GROUP BY b.account_from, b.m
"""

FLAGGED_REVIEW_QUEUE_SQL = """
WITH days AS (SELECT account_from, CAST(timestamp AS DATE) AS d, COUNT(*) AS n FROM transfers
              WHERE timestamp IS NOT NULL GROUP BY ALL),
s AS (SELECT account_from FROM transfers WHERE currency = 'PLN' AND amount BETWEEN 10000 AND 14999
      GROUP BY account_from HAVING COUNT(*) >= 3),
f AS (SELECT txn_id, timestamp, account_from, amount, currency, country,
             COALESCE(account_from IN (SELECT account_from FROM s WHERE account_from IS NOT NULL), FALSE) AS structuring,
             COALESCE(account_from IN (SELECT account_from FROM transfers WHERE account_from IS NOT NULL
                      AND country IN ('IR', 'KP', 'RU', 'BY', 'CY')), FALSE) AS high_risk_country,
             COALESCE(account_from IN (SELECT account_from FROM days WHERE account_from IS NOT NULL AND n > 4), FALSE) AS velocity
      FROM transfers WHERE flagged)
SELECT *, structuring OR high_risk_country OR velocity AS rules_agree FROM f
"""
