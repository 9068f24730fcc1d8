"""Panel building blocks on hand-made rows: dedupe, imputation, windows, calendar and holidays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stormpanel.functions.calendar import add_holiday_flags, calendar_risk, us_federal_holidays
from stormpanel.operators import features, panel
from stormpanel.sources.landed import ingest_weather_files
from stormpanel.sources.schemas import STORE_DAILY, STORE_WEATHER

D = dt.date
TS = dt.datetime


def facts(spark, rows):
    return spark.createDataFrame(rows, STORE_DAILY)


def test_latest_facts_keeps_latest_load_and_collapses_copies(spark):
    rows = [
        (1, D(2022, 1, 3), 10, 8, 2, TS(2022, 1, 4)),
        (1, D(2022, 1, 3), 10, 8, 2, TS(2022, 1, 4)),      # exact copy
        (1, D(2022, 1, 3), 12, 9, 3, TS(2022, 2, 1)),      # late correction wins
        (2, D(2022, 1, 3), None, -1, None, TS(2022, 1, 4)),  # dirty values kept as landed
    ]
    got = {r["store_id"]: r for r in panel.latest_facts(facts(spark, rows)).collect()}
    assert (got[1]["invoice_count"], got[1]["oc_count"], got[1]["fleet_oc_count"]) == (12, 9, 3)
    assert (got[2]["invoice_count"], got[2]["oc_count"]) == (None, -1)


def test_summed_facts_sums_every_row(spark):
    rows = [(1, D(2022, 1, 3), 10, 8, None, TS(2022, 1, 4)), (1, D(2022, 1, 3), 10, 8, None, TS(2022, 1, 4)),
            (1, D(2022, 1, 4), None, None, None, TS(2022, 1, 5))]
    got = {r["invoice_date"]: r for r in panel.summed_facts(facts(spark, rows)).collect()}
    assert (got[D(2022, 1, 3)]["oc_count"], got[D(2022, 1, 3)]["fleet_oc_count"], got[D(2022, 1, 3)]["n_rows"]) \
        == (16, None, 2)
    assert got[D(2022, 1, 4)]["oc_count"] is None


def test_weather_ingest_recovers_store_and_turns_nan_into_null(spark):
    nan = float("nan")
    rows = [("weather/store_id=104233_daily.csv", None, TS(2022, 1, 1, 5), nan, 1.0, 2.0, 0.0, nan, None, 3.0,
             None, None, None, TS(2023, 1, 1)),
            ("cache/store_57311.parquet", 57311, TS(2022, 1, 1), 5.0, 1.0, 2.0, 0.0, 0.0, None, 3.0, None, None,
             None, TS(2023, 1, 1)),
            ("weather/Store_9.csv", None, TS(2022, 1, 1), 5.0, 1.0, 2.0, 0.0, 0.0, None, 3.0, None, None, None,
             TS(2023, 1, 1))]
    got = ingest_weather_files(spark.createDataFrame(rows, STORE_WEATHER)).collect()
    assert got[0]["store_id"] == 104233 and got[0]["weather_date"] == D(2022, 1, 1)
    assert got[0]["tavg"] is None and got[0]["snow"] is None
    assert got[1]["store_id"] == 57311
    assert got[2]["store_id"] is None  # file names are matched case-sensitively


def test_latest_weather_prefers_latest_pull(spark):
    rows = [("cache/store_5.parquet", 5, TS(2022, 1, 1), 1.0, 0.0, 2.0, 0.0, 0.0, None, 3.0, None, None, None,
             TS(2023, 1, 1)),
            ("weather/store_id=5_daily.csv", None, TS(2022, 1, 1, 5), 1.1, 0.0, 2.0, 0.0, 0.0, None, 3.0, None,
             None, None, TS(2024, 1, 1))]
    got = panel.latest_weather(spark.createDataFrame(rows, STORE_WEATHER)).collect()
    assert len(got) == 1 and got[0]["tavg"] == 1.1


def test_group_median_imputation_uses_middle_average(spark):
    rows = [(1, D(2022, 1, d), v) for d, v in [(1, 1.0), (2, 2.0), (3, 4.0), (4, 10.0), (5, None)]] + \
        [(1, D(2022, 2, 1), None), (2, D(2022, 1, 5), None)]
    df = spark.createDataFrame(rows, "store_id long, invoice_date date, tavg double")
    out = panel.impute_group_median(df, ["tavg"], ["store_id", F.month("invoice_date")])
    got = {(r["store_id"], r["invoice_date"]): r["tavg"] for r in out.collect()}
    assert got[(1, D(2022, 1, 5))] == 3.0
    assert got[(1, D(2022, 2, 1))] is None and got[(2, D(2022, 1, 5))] is None


def test_lags_and_rolling_never_cross_stores(spark):
    rows = [(s, D(2022, 1, 1) + dt.timedelta(days=i), 100 * s + i) for s in (1, 2) for i in range(10)]
    df = spark.createDataFrame(rows, "store_id long, invoice_date date, oc_count long")
    out = features.add_lags(df, {"oc_count": [1, 7]}, names={"oc_count": "oc"})
    out = features.add_rolling(out, windows={7: 3}, std={7: 3})
    got = {(r["store_id"], r["invoice_date"].day): r for r in out.collect()}
    assert got[(2, 1)]["oc_lag1"] is None and got[(2, 2)]["oc_lag1"] == 200
    assert got[(2, 3)]["oc_roll7"] is None          # only two earlier rows
    assert got[(2, 4)]["oc_roll7"] == 201.0         # mean of 200, 201, 202
    assert got[(1, 8)]["oc_lag7"] == 100
    assert abs(got[(1, 10)]["oc_std7"] - 2.160246899469287) < 1e-9


def test_lags_count_rows_not_days(spark):
    rows = [(1, D(2022, 1, 1), 1), (1, D(2022, 1, 20), 2)]
    df = spark.createDataFrame(rows, "store_id long, invoice_date date, oc_count long")
    out = features.add_lags(df, {"oc_count": [1]}).orderBy("invoice_date").collect()
    assert out[1]["oc_count_lag1"] == 1


def test_days_since_ignores_the_current_event(spark):
    rows = [(1, D(2022, 1, 1), 1), (1, D(2022, 1, 3), 1), (1, D(2022, 1, 10), 0), (2, D(2022, 1, 11), 0)]
    df = spark.createDataFrame(rows, "store_id long, invoice_date date, has_heavy_rain int")
    got = {(r["store_id"], r["invoice_date"].day): r["d"]
           for r in df.select("store_id", "invoice_date", features.days_since("has_heavy_rain").alias("d")).collect()}
    assert got == {(1, 1): None, (1, 3): 2, (1, 10): 7, (2, 11): None}


def test_federal_holidays_with_observed_days(spark):
    days = {r["holiday_date"] for r in us_federal_holidays(spark, 2018, 2022).collect()}
    assert D(2021, 12, 31) in days           # New Year 2022 falls on a Saturday
    assert D(2021, 6, 18) in days and D(2020, 6, 19) not in days  # Juneteenth only from 2021
    assert D(2022, 11, 24) in days and D(2018, 5, 28) in days     # Thanksgiving, last Monday of May
    assert D(2022, 12, 26) in days and D(2022, 12, 25) in days
    assert len(days) == 60


def test_calendar_risk_levels(spark):
    hol = us_federal_holidays(spark, 2018, 2022)
    rows = [(D(2021, 12, 23),), (D(2021, 12, 24),), (D(2021, 12, 26),), (D(2022, 3, 2),), (D(2022, 1, 18),)]
    df = add_holiday_flags(spark.createDataFrame(rows, "invoice_date date"), hol)
    got = {r["invoice_date"]: r["p"] for r in df.select("invoice_date", calendar_risk().alias("p")).collect()}
    assert got == {D(2021, 12, 23): 0.0, D(2021, 12, 24): 1.0, D(2021, 12, 26): 0.7, D(2022, 3, 2): 0.0,
                   D(2022, 1, 18): 0.7}
