"""Business rules below, at and above each threshold, and with NULL inputs."""

from __future__ import annotations

import datetime as dt
import time
from decimal import Decimal

from pyspark.sql import functions as F

from bankmarts.functions import dates, rules

AS_OF = dt.date(2024, 6, 15)


def classify(spark, rows, schema, rule):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(rule).collect()]


def test_value_tier_thresholds_are_inclusive(spark):
    values = [None, "9999.99", "10000", "99999.99", "100000", "499999.99", "500000"]
    rows = [(None if v is None else Decimal(v),) for v in values]
    got = classify(spark, rows, "aum decimal(18,2)", rules.value_tier("aum"))
    assert got == ["MASS", "MASS", "MASS_AFFLUENT", "MASS_AFFLUENT", "MID_VALUE", "MID_VALUE", "HIGH_VALUE"]


def test_complaint_churn_risk_reads_null_as_zero(spark):
    rows = [(None, None), (0, 0), (0, 1), (1, 2), (1, 3), (2, 2)]
    got = classify(spark, rows, "hp bigint, n bigint", rules.complaint_churn_risk("hp", "n"))
    assert got == ["NONE", "NONE", "LOW", "LOW", "MEDIUM", "HIGH"]


def test_engagement_tests_recency_before_frequency(spark):
    rows = [
        (None, None),
        (dt.date(2023, 12, 14), 60),
        (dt.date(2023, 12, 15), 9),
        (dt.date(2023, 12, 15), 10),
        (dt.date(2023, 12, 15), 49),
        (dt.date(2023, 12, 15), 50),
        (dt.date(2024, 7, 1), 50),
    ]
    got = classify(spark, rows, "last date, n bigint", rules.engagement_status("last", "n", AS_OF))
    assert got == ["DORMANT", "INATTIVO", "POCO_ATTIVO", "ATTIVO", "ATTIVO", "MOLTO_ATTIVO", "MOLTO_ATTIVO"]


def test_performance_tier_lets_nulls_fall_through(spark):
    rows = [(30, 3.5), (30, 3.49), (30, None), (29, 5.0), (15, 1.0), (14, 5.0), (5, 1.0), (4, 5.0), (None, None)]
    got = classify(spark, rows, "a bigint, s double", rules.performance_tier("a", "s"))
    assert got == [
        "STAR", "GROWING", "GROWING", "GROWING", "GROWING", "NICHE", "NICHE", "UNDERPERFORMING", "UNDERPERFORMING",
    ]


def test_ratios_are_null_on_zero_or_null_denominators(spark):
    rows = [(1, 2), (0, 0), (None, 3), (3, None)]
    got = classify(spark, rows, "a bigint, b bigint", rules.ratio("a", "b"))
    assert got == [0.5, None, None, None]


def test_recurring_revenue_is_exact_and_null_safe(spark):
    rows = [(3, Decimal("9.90")), (None, Decimal("5.00")), (2, None)]
    df = spark.createDataFrame(rows, "n bigint, fee decimal(18,2)")
    out = df.select(rules.recurring_revenue("n", "fee"), rules.recurring_revenue("n", "fee", months=12)).collect()
    assert [tuple(r) for r in out] == [(Decimal("29.70"), Decimal("356.40")), (None, None), (None, None)]


def test_acceptance_rate_may_exceed_one(spark):
    rows = [("ACCETTATO", "APERTO"), ("ACCETTATO", "CHIUSO"), ("RIFIUTATO", "APERTO")]
    df = spark.createDataFrame(rows, "esito string, stato string")
    assert df.agg(rules.acceptance_rate()).first()[0] == 2.0


def test_digital_share_keeps_unknown_channels_in_the_denominator(spark):
    rows = [("APP",), ("WEB",), ("app",), (None,)]
    df = spark.createDataFrame(rows, "canale string")
    assert df.agg(rules.digital_share()).first()[0] == 0.5


def test_calendar_boundaries_and_month_end_clamping(spark):
    df = spark.createDataFrame([(dt.date(2023, 12, 31), dt.date(2024, 1, 1))], "a date, b date")
    row = df.select(
        dates.year_boundaries(F.col("b"), F.col("a")),
        dates.month_boundaries(F.col("b"), F.col("a")),
        dates.months_back(dt.date(2024, 2, 29), 12),
        dates.months_back(dt.date(2024, 8, 31), 6),
    ).first()
    assert tuple(row) == (1, 1, dt.date(2023, 2, 28), dt.date(2024, 2, 29))


def test_run_parameters_resolve_once():
    assert dates.resolve_as_of("2024-06-15") == AS_OF
    assert dates.resolve_loaded_at("2024-06-16T03:00:00") == dt.datetime(2024, 6, 16, 3)
    assert isinstance(dates.resolve_as_of(None), dt.date)


def test_the_default_load_stamp_is_the_true_instant_in_any_time_zone(spark, monkeypatch):
    monkeypatch.setenv("TZ", "Europe/Rome")
    time.tzset()
    try:
        stamp = spark.range(1).select(dates.timestamp_col(dates.resolve_loaded_at()).cast("long")).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert abs(stamp - time.time()) < 60
