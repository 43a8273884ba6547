"""What load runs report and how listing messages become dated spans, on rows made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marketsignals.operators.universe import listing_history
from marketsignals.plans.load import incremental_refresh, load_summary

from .series import bars_frame
from .test_payloads import FEB, MAR, ROW, T0, body, responses


def test_listing_spans_start_where_name_or_market_changes(spark):
    messages = [
        (0, "2330", "\t台積電　", "TSE"),
        (0, "2330", "\t台積電　", "TSE"),
        (1, "2330.TW", "台積電", "TSE"),
        (2, "2330", "  ", "TSE"),
        (3, "2330", None, "TSE"),
        (4, "2330", "TSMC", "OTC"),
        (5, " ", "nobody", "TSE"),
    ]
    feed = spark.createDataFrame(
        [(T0 + dt.timedelta(hours=h), *rest, "feed") for h, *rest in messages],
        "received_at timestamp, code string, name string, market string, source string",
    )
    start = int(T0.timestamp())
    hour = [((F.unix_timestamp(c) - start) / 3600).cast("int").alias(c) for c in ("valid_from", "valid_to")]
    spans = listing_history(feed).select("symbol", *hour, "name", "market", "is_current").orderBy("valid_from")
    assert [tuple(r) for r in spans.collect()] == [
        ("2330", 0, 2, "台積電", "TSE", False),
        ("2330", 2, 4, None, "TSE", False),
        ("2330", 4, None, "TSMC", "OTC", True),
    ]


def test_load_summary_counts_each_run(spark):
    runs = spark.createDataFrame(
        [
            (1, "backfill", T0, T0, FEB, MAR, ["2330"]),
            (2, "backfill", T0, T0, MAR, FEB, ["2330"]),
            (3, "poll", T0, None, FEB, FEB, ["1101"]),
        ],
        "run_id bigint, run_kind string, started_at timestamp, finished_at timestamp, "
        "start_month date, end_month date, symbols array<string>",
    )
    landed = responses(spark, [
        (1, 1, "2330", FEB, 1, 200, body([ROW, ROW])),
        (2, 1, "2330", MAR, 1, 200, body([], "NO_DATA")),
        (3, 1, "2330", MAR, 2, 200, body([ROW])),
        (4, 3, "1101", FEB, 1, 200, "[1, 2]"),
    ])
    assert sorted(tuple(r) for r in load_summary(runs, landed).collect()) == [
        (1, "backfill", 2, 2, 0, 1, 1, "ok"),
        (2, "backfill", 0, 0, 0, 0, 0, "no_bars"),
        (3, "poll", 1, 0, 1, 0, 0, "no_bars"),
    ]


def test_refreshes_apply_in_order_of_their_runs(spark):
    def at(close):
        return body([ROW[:6] + [close] + ROW[7:]])

    hour = dt.timedelta(hours=1)
    # Run 3 started after run 2 but was fetched before it; run 4 ties with run 3; run 1 is no refresh.
    runs = spark.createDataFrame(
        [(1, "backfill", T0 + 9 * hour), (2, "incremental", T0), (3, "incremental", T0 + hour), (4, "incremental", T0 + hour)],
        "run_id bigint, run_kind string, started_at timestamp",
    )
    landed = responses(spark, [
        (1, 1, "2330", FEB, 1, 200, at("999.00")),
        (2, 3, "2330", FEB, 1, 200, at("--")),
        (3, 2, "2330", FEB, 1, 200, at("101.50")),
        (4, 4, "2330", FEB, 1, 200, at("105.00")),
    ])
    stored = bars_frame(spark, [50, 51], "2330")

    def refreshed(last_run):
        rows = incremental_refresh(stored, runs.where(F.col("run_id") <= last_run), landed).orderBy("trade_date").collect()
        return [None if r["close"] is None else float(r["close"]) for r in rows]

    assert refreshed(1) == [50, 51]
    assert refreshed(2) == [50, 51, 101.5]
    assert refreshed(3) == [50, 51, None]
    assert refreshed(4) == [50, 51, 105]
