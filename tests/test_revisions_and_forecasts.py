"""Signals known at each month's end, against a scan per cut; chances of signals, on made-up prices and responses."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
from decimal import Decimal

from marketsignals.operators.forecast import forecast_errors, forecast_signal_gains, signal_features
from marketsignals.operators.merge import upsert_prices
from marketsignals.operators.signals import full_signal_scan
from marketsignals.plans.load import landed_bars
from marketsignals.plans.revisions import signal_revisions
from marketsignals.schemas import EXCHANGE_RESPONSES
from marketsignals.session import new_work_dir

from .series import bars_frame

KEY = ("symbol", "signal_date", "signal", "tolerance_days")
MONTHS = [dt.date(2023 + m // 12, m % 12 + 1, 1) for m in range(9, 17)]


def walk(seed: int, rows: int) -> list[Decimal]:
    chance, price, out = random.Random(seed), 3000, []
    for _ in range(rows):
        price = max(100, price + chance.randint(-90, 90))
        out.append(Decimal(price) / 100)
    return out


def responses(spark):
    """Each month of two symbols, fetched several times over half a year, with restated closes and failures."""
    chance, rows = random.Random(5), []
    for symbol in ("A", "B.TW"):
        for month in MONTHS:
            days = [month + dt.timedelta(days=i) for i in range(31) if (month + dt.timedelta(days=i)).month == month.month]
            closes = walk(hash(month.toordinal()), len(days))
            for run in range(chance.randint(1, 4)):
                for attempt in (2, 1)[: chance.randint(1, 2)]:
                    # Instants on the cut itself belong to the next one.
                    fetched = dt.datetime(2024, chance.randint(6, 11), chance.choice([1, 9, 30]), tzinfo=dt.timezone.utc)
                    kept = days[: chance.choice([8, 31, 31])]
                    restated = chance.choice([0, 0, 3])
                    data = [
                        [f"{d.year - 1911}/{d:%m/%d}", "1,000", "9", "1", "1", "1", str(c + restated) if d.day % 29 else "--", "0", "5"]
                        for d, c in zip(kept, closes)
                    ]
                    body = json.dumps({"stat": chance.choice(["OK", "OK", "OK", "none"]), "data": data})
                    status = chance.choice([200, 200, 200, 503])
                    rows.append((len(rows), run, symbol, month, attempt, status, fetched, body))
    return spark.createDataFrame(rows + rows[:3], EXCHANGE_RESPONSES).coalesce(1)


def found(scan) -> dict[tuple, tuple]:
    return {tuple(row[c] for c in KEY): (row["close"], row["ma20"], row["trend"]) for row in scan.collect()}


def test_revisions_equal_a_scan_at_every_cut(spark):
    landed = responses(spark)
    # Stored bars of one symbol with responses and of one without.
    stored = bars_frame(spark, walk(1, 90), "A").union(bars_frame(spark, walk(2, 90), "C"))
    known, expected = found(full_signal_scan(stored)), []
    for month in range(7, 13):
        cut = dt.date(2024, month, 1)
        before = landed.where(f"fetched_at < timestamp'{cut} 00:00:00+00:00'")
        now = found(full_signal_scan(upsert_prices(stored, landed_bars(before)[0])))
        expected += [(cut, *key, "added", *now[key]) for key in now.keys() - known.keys()]
        expected += [(cut, *key, "withdrawn", *known[key]) for key in known.keys() - now.keys()]
        known = now
    got = signal_revisions(spark, stored, landed, new_work_dir(spark, "revisions-test"))
    assert got.columns == ["known_at", *KEY, "change", "close", "ma20", "trend"]
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert {row[5] for row in expected} == {"added", "withdrawn"}


def test_no_responses_revise_nothing(spark):
    stored = bars_frame(spark, walk(1, 90), "A")
    none = spark.createDataFrame([], EXCHANGE_RESPONSES)
    assert signal_revisions(spark, stored, none, new_work_dir(spark, "revisions-test")).count() == 0


def three_years(spark, rows: int, symbols: int = 4):
    bars = bars_frame(spark, walk(0, rows), "S0")
    for seed in range(1, symbols):
        bars = bars.union(bars_frame(spark, walk(seed, rows), f"S{seed}"))
    return bars


def test_outcomes_and_past_shares_equal_a_recount(spark):
    bars = three_years(spark, 900)
    series = {}
    for row in bars.orderBy("symbol", "trade_date").collect():
        series.setdefault(row["symbol"], []).append((row["trade_date"], row["close"]))
    outcomes = []
    for symbol, date, signal, tolerance in found(full_signal_scan(bars)):
        at = next(i for i, (day, _) in enumerate(series[symbol]) if day == date)
        later = series[symbol][at + 20] if at + 20 < len(series[symbol]) else None
        paid = later and (later[1] > series[symbol][at][1] if signal.startswith("Buy") else later[1] < series[symbol][at][1])
        outcomes.append(((symbol, date, signal, tolerance), paid, later and later[0].year))
    expected = {}
    for key, paid, _ in outcomes:
        past = [p for _, p, year in outcomes if year and year < key[1].year]
        if past:
            expected[key] = (paid, round(sum(past) / len(past), 12))
    signals = signal_features(bars).cache()
    rows = forecast_signal_gains(signals).collect()
    assert {tuple(row[c] for c in KEY): (row["paid"], round(row["past_share"], 12)) for row in rows} == expected
    assert all(0 <= row["chance"] <= 1 for row in rows)
    # Bars after a year's last day change none of its chances.
    chances = {tuple(row[c] for c in KEY): row["chance"] for row in rows}
    shorter = forecast_signal_gains(signal_features(bars.where("trade_date < '2026-01-01'")).cache()).collect()
    assert shorter
    assert all(math.isclose(row["chance"], chances[tuple(row[c] for c in KEY)], abs_tol=1e-9) for row in shorter)


def test_a_rule_that_pays_is_learned(spark):
    signals = signal_features(three_years(spark, 900, symbols=16))
    # Invented outcomes: after a rise over five rows signals pay, else they do not.
    made = signals.withColumn("paid", signals["move_5"] > 0).withColumn("known_year", signals["signal_date"].substr(1, 4).cast("int"))
    errors = forecast_errors(forecast_signal_gains(made.cache())).collect()
    assert errors
    assert all(row["chance_error"] < 0.8 * row["past_share_error"] for row in errors), errors


def test_signals_without_a_past_have_no_chance(spark):
    assert forecast_signal_gains(signal_features(three_years(spark, 200))).count() == 0
