"""Plan shape, JSON round trips, approximate answers and the learned trend labeller on the test tables."""

from __future__ import annotations

import json
import math
from collections import Counter

from marketsignals.operators import reports as R
from marketsignals.operators import signals as S
from marketsignals.operators.indicators import moving_averages
from marketsignals.plans import jobs
from marketsignals.sources.tables import read_bars


def plan_text(df) -> str:
    """The physical plan as planned before adaptive re-optimisation."""
    return df._jdf.queryExecution().executedPlan().toString()


def test_full_scan_is_one_exchange_and_jvm_only(spark, data_root):
    scan = S.full_signal_scan(read_bars(spark, f"{data_root}/sf0.01"))
    text = plan_text(scan)
    assert text.count("Exchange hashpartitioning") == 1
    assert "Python" not in text and "ArrowEval" not in text and "BatchEval" not in text


def test_scan_prunes_columns(spark, data_root):
    scan = S.full_signal_scan(read_bars(spark, f"{data_root}/sf0.01"))
    text = scan._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<trade_date:date,symbol:string,close:decimal(10,2)>" in text


def test_signal_json_round_trip(spark, data_root):
    df = jobs.export_signals_json(spark, f"{data_root}/sf0.01")
    signals = {(r["symbol"], r["signal_date"]): r for r in S.rule1_and_5(read_bars(spark, f"{data_root}/sf0.01")).collect()}
    rows = df.collect()
    assert len(rows) == len(signals)
    for r in rows:
        obj = json.loads(r["json"])
        assert list(obj) == ["symbol", "signal_date", "close", "ma20", "previous_trend", "current_trend", "buy_or_sell"]
        s = signals[(r["symbol"], r["signal_date"])]
        assert obj["signal_date"] == s["signal_date"].isoformat()
        assert math.isclose(obj["close"], float(s["close"])) and math.isclose(obj["ma20"], float(s["ma20"]))
        assert obj["buy_or_sell"] == s["buy_or_sell"]


def test_trend_json_keeps_nulls_and_unicode(spark, data_root):
    df = jobs.export_trend_json(spark, f"{data_root}/odd")
    summary = {r["symbol"]: r for r in jobs.trend_summary(spark, f"{data_root}/odd").collect()}
    for r in df.collect():
        obj = json.loads(r["json"])
        assert len(obj) == 11 and obj["symbol"] == r["symbol"]
        assert obj["total_days"] == summary[r["symbol"]]["total_days"]
        assert "\\u" not in r["json"]


def test_approx_quantiles_within_rank_bound(spark, data_root):
    bars = read_bars(spark, f"{data_root}/sf0.01")
    with_ma = moving_averages(bars.select("symbol", "trade_date", "close"), windows=(20,)).collect()
    dist = sorted(float((r["close"] - r["ma20"]) / r["ma20"]) for r in with_ma if r["close"] is not None and r["ma20"] is not None)
    n = len(dist)
    for r in R.approx_ma_distance_quantiles(bars).collect():
        target = math.ceil(r["p"] * n)
        ranks = [i + 1 for i, v in enumerate(dist) if math.isclose(v, r["value"], rel_tol=1e-9, abs_tol=1e-12)]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_approx_signal_symbols_close_to_exact(spark, data_root):
    scan = S.full_signal_scan(read_bars(spark, f"{data_root}/sf0.01"))
    exact = Counter()
    seen = set()
    for r in scan.collect():
        key = (r["signal_date"].replace(day=1), r["symbol"])
        if key not in seen:
            seen.add(key)
            exact[key[0]] += 1
    approx = {r["month"]: r["symbols"] for r in R.approx_signal_symbols(scan).collect()}
    assert set(approx) == set(exact)
    for m, n in exact.items():
        assert abs(approx[m] - n) <= max(1, math.ceil(0.05 * n))


def test_learned_labels_beat_the_majority_baseline(spark, data_root):
    rows = jobs.learn_stored_trend(spark, f"{data_root}/sf0.01").collect()
    assert rows
    bars = read_bars(spark, f"{data_root}/sf0.01")
    from marketsignals.functions import normalize_trend
    from marketsignals.operators.learn import held_out

    train = bars.where(~held_out()).select(normalize_trend("trend").alias("t")).where("t IS NOT NULL").collect()
    majority = Counter(r["t"] for r in train).most_common(1)[0][0]
    acc = sum(r["label"] == r["predicted"] for r in rows) / len(rows)
    base = sum(r["label"] == majority for r in rows) / len(rows)
    assert acc >= base


def test_latest_trend_report_lines_match_rows(spark, data_root):
    rows = {(r["symbol"], r["trade_date"]): r for r in jobs.latest_trend_rows(spark, f"{data_root}/odd").collect()}
    lines = jobs.latest_trend_report(spark, f"{data_root}/odd").collect()
    assert len(lines) == len(rows)
    for r in lines:
        src = rows[(r["symbol"], r["trade_date"])]
        ma = "NULL" if src["ma_value"] is None else f"{src['ma_value']:.2f}"
        trend = src["trend"] if src["trend"] is not None else "NULL"
        assert r["line"] == f"{r['trade_date'].isoformat()} | {r['symbol']} | MA: {ma} | 趨勢: {trend}"
