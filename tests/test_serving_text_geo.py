"""Forecast payloads, chat routing, nearest neighbours and as-of joins on hand-made rows."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
from stormpanel.operators import forecast, text
from stormpanel.sources.landed import parse_forecast_payloads
from stormpanel.sources.schemas import CHAT_MESSAGES, FORECAST_PAYLOADS, STORE_MASTER

TS = dt.datetime
D = dt.date


def _payload(days, **arrays):
    daily = {"time": days, **arrays}
    return json.dumps({"latitude": 1.0, "longitude": 2.0, "daily": daily})


def test_payload_parse_defaults_units_and_quarantine(spark):
    good = _payload(["2023-08-01", "2023-08-02", "2023-08-03"], temperature_2m_mean=[0.0, None],
                    temperature_2m_min=[1.0, 2.0, 3.0], temperature_2m_max=[5.0, 6.0, None],
                    precipitation_sum=[0.5, None, 2.0], windspeed_10m_max=[10.0, 11.0, 12.0])
    rows = [(1, 7, TS(2023, 8, 1, 6), good), (2, 7, TS(2023, 8, 1, 7), good[:40]),
            (3, 8, TS(2023, 8, 1, 8), json.dumps({"daily": {"temperature_2m_mean": [1.0]}}))]
    parsed, bad = parse_forecast_payloads(spark.createDataFrame(rows, FORECAST_PAYLOADS))
    got = {r["forecast_date"]: r for r in parsed.collect()}
    assert len(got) == 3
    first, second, third = got[D(2023, 8, 1)], got[D(2023, 8, 2)], got[D(2023, 8, 3)]
    assert first["tavg"] == 0.0 and second["tavg"] == 15.0 and third["tavg"] == 15.0  # real 0.0 kept
    assert third["tmax"] == 20.0 and second["prcp"] == 0.0 and first["snow"] == 0.0   # snowfall absent
    assert sorted(r["fetch_id"] for r in bad.collect()) == [2, 3]


def test_snowfall_is_converted_to_mm(spark):
    p = _payload(["2023-12-01"], snowfall_sum=[1.5])
    parsed, _ = parse_forecast_payloads(spark.createDataFrame([(1, 1, TS(2023, 12, 1), p)], FORECAST_PAYLOADS))
    assert parsed.collect()[0]["snow"] == 15.0


def test_chat_routing_rules(spark):
    # Conversations made up for the test.
    msgs = [
        (1, 0, "user", "how is store 104233 doing", TS(2023, 1, 1)),
        (1, 1, "assistant", "store 101166 looks fine", TS(2023, 1, 1)),
        (2, 0, "user", "store104233 please", TS(2023, 1, 1)),
        (3, 0, "user", "call 1234567 or see #101166", TS(2023, 1, 1)),
        (3, 0, "user", "call 1234567 or see #101166", TS(2023, 1, 1)),
        (4, 0, "system", "store 101166", TS(2023, 1, 1)),
        (5, 0, "user", "store 99999 zip 10001", TS(2023, 1, 1)),
        (6, 2, "user", None, TS(2023, 1, 1)),
        (6, 1, "user", "store 101166", TS(2023, 1, 1)),
        (7, 0, "USER", "store 101166", TS(2023, 1, 1)),
        (8, 0, "user", "magasin é101166 et 101166", TS(2023, 1, 1)),
    ]
    stores = spark.createDataFrame([(104233,) + (None,) * 12, (101166,) + (None,) * 12], STORE_MASTER)
    out = text.route_conversations(spark.createDataFrame(msgs, CHAT_MESSAGES), stores, 57311)
    got = {r["conversation_id"]: (r["mentioned_id"], r["store_id"], r["routed"]) for r in out.collect()}
    assert got == {1: (104233, 104233, True), 2: (None, 57311, False), 3: (101166, 101166, True),
                   4: (None, 57311, False), 5: (99999, 57311, False), 6: (None, 57311, False),
                   7: (None, 57311, False), 8: (101166, 101166, True)}


def test_latest_payload_as_of(spark):
    fetches = spark.createDataFrame(
        [(1, 10, TS(2023, 7, 1, 8)), (1, 11, TS(2023, 7, 3, 8)), (1, 12, TS(2023, 7, 3, 9)), (2, 20, TS(2023, 7, 2))],
        "store_id long, fetch_id long, fetched_at timestamp_ntz")
    req = spark.createDataFrame(
        [(100, 1, TS(2023, 7, 1, 7)), (101, 1, TS(2023, 7, 1, 9)), (102, 1, TS(2023, 7, 3, 8, 30)),
         (103, 1, TS(2023, 7, 9)), (104, 2, TS(2023, 7, 2)), (105, 3, TS(2023, 7, 2))],
        "request_id long, store_id long, received_at timestamp_ntz")
    got = {r["request_id"]: r["fetch_id"] for r in forecast.latest_payload_as_of(req, fetches).collect()}
    assert got == {101: 10, 102: 11, 103: 12, 104: 20}


def test_planning_range_rounds_half_to_even(spark):
    df = spark.createDataFrame([(10.0, 5.0), (50.0, 0.0), (2.5, 0.0)], "typical_oc double, pct_impact double")
    got = [tuple(r) for r in df.select(*[v.alias(k) for k, v in forecast.planning_range().items()]).collect()]
    # 10.5 → 10; band (1.5 + 3) × 1.3 = 5.85 → 6. 50: band 13.65 → 14. 2.5 → 2; band 4.3875 → 4.
    assert got == [(10, 4, 16), (50, 36, 64), (2, 0, 6)]
