"""Reports over bars and signals, against loops over invented closes and against rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import groupby

import pytest

from marketsignals.operators import indicators, reports, responses, signals, trend
from marketsignals.schemas import EXCHANGE_RESPONSES

from .series import bars_frame, day
from .test_backtest import SERIES, averages, frame, labels, scan

T0 = dt.datetime(2024, 3, 5, 1)
STORED = {symbol: [(None, "UP", "DOWN", "SIDEWAYS")[i // 7 % 4] for i in range(len(c))] for symbol, c in SERIES.items()}


def computed():
    for symbol, closes in SERIES.items():
        ma20 = averages(closes, 20)
        yield symbol, closes, ma20, labels(ma20, 5, 3)


def tuples(df):
    return sorted((tuple(row) for row in df.collect()), key=repr)


def test_runs_and_transitions_of_labels(spark):
    runs, pairs, symbols = [], Counter(), defaultdict(set)
    for symbol, _, _, found in computed():
        for label, group in groupby(enumerate(found), key=lambda item: item[1]):
            rows = [i for i, _ in group]
            if label:
                runs.append((symbol, day(rows[0]), day(rows[-1]), label, len(rows)))
        for pair in zip(found, found[1:]):
            if None not in pair:
                pairs[pair] += 1
                symbols[pair].add(symbol)
    got = trend.trend_runs(frame(spark)).select("symbol", "start_date", "end_date", "trend", "rows")
    assert tuples(got) == sorted(runs, key=repr)
    expected = sorted((*pair, n, len(symbols[pair])) for pair, n in pairs.items())
    assert tuples(trend.trend_transitions(frame(spark)).select("from_trend", "to_trend", "pairs", "symbols")) == expected


def test_stale_labels(spark):
    expected = [
        (symbol, day(i), STORED[symbol][i], found[i])
        for symbol, _, _, found in computed()
        for i in range(len(found))
        if STORED[symbol][i] != found[i]
    ]
    got = trend.stale_trend_audit(frame(spark, STORED)).select("symbol", "trade_date", "stored", "computed")
    assert tuples(got) == sorted(expected, key=repr)


def test_looking_back_jumps_over_rows_without_average_or_trend(spark):
    sides, before, counts = [], [], []
    for symbol, closes, ma20, _ in computed():
        rows = [i for i in range(len(closes)) if ma20[i] is not None and STORED[symbol][i]]
        own = [(closes[i] > ma20[i]) - (closes[i] < ma20[i]) for i in rows]
        for k, i in enumerate(rows):
            sides.append((symbol, day(i), *(own[k - n] if k >= n else None for n in range(8))))
            before.append((symbol, day(i), STORED[symbol][rows[k - 1]] if k else None, STORED[symbol][i]))
            last = own[max(0, k - 8) : k]
            counts.append((symbol, day(i), *((last.count(-1), last.count(1)) if k else (None, None))))
    bars = frame(spark, STORED)
    assert tuples(signals.lagged_sides(bars, require_trend=True)) == sorted(sides, key=repr)
    assert tuples(signals.previous_trend(bars, require_trend=True)) == sorted(before, key=repr)
    assert tuples(signals.prior_side_counts(bars, require_trend=True)) == sorted(counts, key=repr)
    seen = signals.eligible_rows(bars, require_trend=True).where("seq = 1").select("symbol", "trade_date")
    assert tuples(seen) == sorted(row[:2] for row in before if row[2] is None)


def test_signals_of_the_scan_and_of_each_dip_length(spark):
    expected = [(symbol, day(i), name) for symbol, *series in computed() for i, name in scan(*series)]
    assert tuples(signals.full_signal_scan(frame(spark)).select("symbol", "signal_date", "signal")) == sorted(expected, key=repr)
    stored = [name for symbol, closes, ma20, _ in computed() for _, name in scan(closes, ma20, STORED[symbol])]
    swept = Counter()
    for row in signals.tolerance_sweep(frame(spark, STORED)).collect():
        swept[row["buy_or_sell"]] += row["signals"]
    assert swept == Counter(name for name in stored if name[-1] in "26")


def test_breadth_counts_symbols_with_an_average(spark):
    sides = defaultdict(list)
    for _, closes, ma20, _ in computed():
        for i, average in enumerate(ma20):
            if average is not None:
                sides[day(i)].append((closes[i] > average) - (closes[i] < average))
    expected = [(d, len(s), s.count(1), s.count(-1), s.count(1) / len(s)) for d, s in sides.items()]
    assert tuples(reports.market_breadth(frame(spark))) == sorted(expected, key=repr)


def test_latest_bar_needs_a_trade(spark):
    bars = bars_frame(spark, [5, 6, None, None], "A").union(bars_frame(spark, [None, None], "B"))
    assert tuples(reports.latest_bar(bars)) == [("A", day(1), Decimal("6.00"), 1000, day(3), 2)]


def test_direction_skips_rows_without_average(spark):
    values = [3, None, 4, 4, 2]
    rows = [("A", day(i), None if v is None else Decimal(v)) for i, v in enumerate(values)]
    table = spark.createDataFrame(rows, "symbol string, trade_date date, ma20 decimal(10,2)")
    got = [row["direction"] for row in indicators.ma_direction(table).orderBy("trade_date").collect()]
    assert got == [None, 1, 0, -1]


def test_ranks_and_lines_of_signals(spark):
    price = Decimal("101.50")
    rows = [
        (symbol, day(i), price, Decimal("100.00"), "DOWN", "SIDEWAYS", "Buy_Granville1")
        for symbol, i in (("B", 3), ("A", 3), ("A", 1), ("A", 9), ("C", 1))
    ]
    table = spark.createDataFrame(
        rows,
        "symbol string, signal_date date, close decimal(10,2), ma20 decimal(10,2),"
        " previous_trend string, current_trend string, buy_or_sell string",
    )
    newest = reports.signals_newest_first(table).orderBy("rank").select("rank", "symbol", "signal_date").collect()
    assert [tuple(r) for r in newest] == [(1, "A", day(9)), (2, "A", day(3)), (3, "B", day(3)), (4, "A", day(1)), (5, "C", day(1))]
    latest = reports.latest_signals(table, 2).where("symbol = 'A'").select("rank", "signal_date")
    assert tuples(latest) == [(1, day(9)), (2, day(3))]
    line = reports.signal_report(table.where("symbol = 'B'")).first()
    assert (line["relation"], line["transition"]) == (">", "DOWN → SIDEWAYS")
    assert "2024-01-04" in line["line"] and "101.5 > MA20: 100.0 " in line["line"]


@pytest.mark.parametrize("start,left", [(-1, ["jan", "feb"]), (0, ["feb"]), (1, ["feb"])])
def test_stopped_runs_lack_what_no_later_run_has(spark, start, left):
    months = {"jan": dt.date(2024, 1, 1), "feb": dt.date(2024, 2, 1)}
    other = T0 + dt.timedelta(days=start)
    runs = spark.createDataFrame(
        [(1, "backfill", T0, None, *months.values(), ["2330", " ", None]), (2, "backfill", other, other, *months.values(), ["2330"])],
        "run_id bigint, run_kind string, started_at timestamp, finished_at timestamp, "
        "start_month date, end_month date, symbols array<string>",
    )
    landed = [
        (1, 2, "2330", months["jan"], 1, 200, T0, "{}"),
        (2, 1, "2330", months["feb"], 1, 200, T0, "<html>busy</html>"),
        (3, 1, "2330", months["feb"], 2, 503, T0, "{}"),
    ]
    got = responses.resume_stopped_run(runs, spark.createDataFrame(landed, EXCHANGE_RESPONSES))
    assert tuples(got) == sorted((1, "2330", months[name]) for name in left)
