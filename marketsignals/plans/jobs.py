"""Runnable jobs: each takes a session and a data folder and returns the job's result DataFrame.

The data folder holds the tables as ``<name>.parquet``. Jobs that write
tables (loads, exports, streams) write them under a fresh folder inside
``spark.checkpoint.dir`` and return what they wrote, read back. Parameters
that a job needs beyond the tables have defaults here and can be passed as
keyword arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import backtest, charts, comovement, forecast, legs, shapes
from ..operators import bars as B
from ..operators import indicators as I
from ..operators import quality as Q
from ..operators import reports as R
from ..operators import responses as RS
from ..operators import signals as S
from ..operators import trend as T
from ..operators import universe as U
from ..operators.intraday import intraday_restatement_log as intraday_log
from ..operators.learn import learn_stored_trend as _learn
from ..operators.merge import upsert_constituents as _upsert_constituents
from ..operators.merge import upsert_prices as _upsert_prices
from ..schemas import BAR_COLUMNS, check_ma
from ..functions import clean_symbol
from ..session import new_work_dir
from ..sources.tables import read_bars, read_table, table_path, write_series, write_table
from ..sources.tables import scan_prices as scan_bars
from ..streaming.alerts import run_stalled_run_alerts
from ..streaming.ingest import (
    run_fetch_health,
    run_latest_polls,
    run_streaming_ingest,
)
from ..streaming.sources import response_stream
from . import load as L
from . import revisions

DEFAULT_SNAPSHOT_DATE = "2026-03-31"
DEFAULT_AS_OF = "2025-01-15"
DEFAULT_RELOAD = ("2025-01-01", "2025-06-01")
DEFAULT_TREND_SYMBOLS = ("0088", "1101", "2330")


def _bars(spark, d):
    return read_bars(spark, d)


def _responses(spark, d):
    return read_table(spark, d, "exchange_responses")


def _cells(spark, d):
    return RS.flatten_payloads(_responses(spark, d))


def _landed_bars(spark, d):
    return L.landed_bars(_responses(spark, d))[0]


# --- cleaning ---------------------------------------------------------------

def clean_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw listing codes mapped to stock symbols."""
    feed = read_table(spark, data_dir, "listing_feed")
    return feed.select("code").distinct().select("code", clean_symbol("code").alias("symbol"))


def clean_roc_dates(spark, data_dir):
    """Distinct payload date texts with their Gregorian date."""
    return B.clean_roc_dates(_cells(spark, data_dir))


def clean_numbers(spark, data_dir):
    """Distinct payload number texts with their value."""
    return B.clean_numbers(_cells(spark, data_dir))


def clean_counts(spark, data_dir):
    """Distinct payload number texts parsed as counts."""
    return B.clean_counts(_cells(spark, data_dir))


def clean_prices(spark, data_dir):
    """Distinct payload number texts parsed as 2-place amounts."""
    return B.clean_prices(_cells(spark, data_dir))


def normalize_missing(spark, data_dir):
    """Distinct payload number texts in their storage forms."""
    return B.normalize_missing(_cells(spark, data_dir))


def conform_schema(spark, data_dir):
    """Stored bars in storage types with canonical trend labels."""
    return B.conform_schema(_bars(spark, data_dir))


def audit_constraints(spark, data_dir):
    """Parsed payload rows that break the bar table's constraints."""
    return B.audit_constraints(_cells(spark, data_dir))


# --- responses and runs -----------------------------------------------------

def select_responses(spark, data_dir):
    """The response used per (symbol, month)."""
    return RS.select_responses(_responses(spark, data_dir))


def flatten_payloads(spark, data_dir):
    """Data rows of the selected OK responses as positional cells."""
    return _cells(spark, data_dir)


def clean_bars(spark, data_dir, work_dir: str | None = None):
    """Typed, de-duplicated bars from the landed responses; rejects are quarantined in the work folder."""
    out = work_dir or new_work_dir(spark, "clean_bars")
    rows = L.stage_rows(spark, RS.selected_elements(_responses(spark, data_dir)), out)
    accepted, rejects = B.split_parsed(rows)
    write_table(rejects, f"{out}/rejects")
    return B.dedup_bars(accepted).select(*BAR_COLUMNS)


def dedup_bars(spark, data_dir):
    """First-arriving bar per key with the number of dropped duplicates."""
    accepted, _ = B.split_rows(_cells(spark, data_dir))
    return B.dedup_bars(accepted)


def union_batches(spark, data_dir):
    """All accepted payload rows before de-duplication."""
    return B.union_batches(_cells(spark, data_dir))


def month_manifest(spark, data_dir):
    """Requested symbol-months of every load run."""
    return RS.month_manifest(read_table(spark, data_dir, "load_runs"))


def missing_months(spark, data_dir):
    """Requested symbol-months without a usable response from their run."""
    return RS.missing_months(read_table(spark, data_dir, "load_runs"), _responses(spark, data_dir))


def resume_stopped_run(spark, data_dir):
    """Symbol-months still to fetch for every stopped run."""
    return RS.resume_stopped_run(read_table(spark, data_dir, "load_runs"), _responses(spark, data_dir))


def load_summary(spark, data_dir):
    """Per-run request, usability and bar counts."""
    return L.load_summary(read_table(spark, data_dir, "load_runs"), _responses(spark, data_dir))


def run_audit(spark, data_dir):
    """Per-run timing and landing audit."""
    return RS.run_audit(read_table(spark, data_dir, "load_runs"), _responses(spark, data_dir))


def fetch_health(spark, data_dir):
    """Daily fetch health per endpoint."""
    return RS.fetch_health(_responses(spark, data_dir))


def duplicate_landings(spark, data_dir):
    """Responses landed more than once."""
    return RS.duplicate_landings(_responses(spark, data_dir))


def data_quality_report(spark, data_dir, work_dir: str | None = None):
    """Dirt counts per requested month."""
    out = work_dir or new_work_dir(spark, "data_quality_report")
    light = L.stage_landed(spark, _responses(spark, data_dir), out)
    rows = L.stage_rows(spark, RS.payload_elements(RS.select_from_landed(light)), out)
    return Q.data_quality_report(light.drop("rows"), rows)


def settling_ages(spark, data_dir):
    """Per days since a trading day, how many of its bars had their final figures."""
    return Q.settling_ages(L.fetched_rows(_responses(spark, data_dir)))


def restatements(spark, data_dir):
    """Stored bars that differ from the landed responses."""
    return Q.restatements(_bars(spark, data_dir), _landed_bars(spark, data_dir))


def symbol_gap_report(spark, data_dir):
    """Per symbol, stretches of requested months without a usable response."""
    return RS.symbol_gap_report(read_table(spark, data_dir, "load_runs"), _responses(spark, data_dir))


def symbol_coverage(spark, data_dir):
    """Stored versus landed history per symbol."""
    return Q.symbol_coverage(_bars(spark, data_dir), _landed_bars(spark, data_dir))


# --- universe and listings --------------------------------------------------

def listing_history(spark, data_dir):
    """Dated name and market spans per symbol."""
    return U.listing_history(read_table(spark, data_dir, "listing_feed"))


def universe_snapshot(spark, data_dir, snapshot_date=DEFAULT_SNAPSHOT_DATE, source="exchange_list"):
    """Constituent rows stamped from the listing feed."""
    return U.universe_snapshot(read_table(spark, data_dir, "listing_feed"), snapshot_date, source)


def upsert_constituents(spark, data_dir, snapshot_date=DEFAULT_SNAPSHOT_DATE, work_dir: str | None = None):
    """Constituents with a fresh universe snapshot merged in, written to a new location."""
    target = read_table(spark, data_dir, "constituents")
    snap = U.universe_snapshot(read_table(spark, data_dir, "listing_feed"), snapshot_date, "exchange_list")
    out = f"{work_dir or new_work_dir(spark, 'upsert_constituents')}/constituents"
    write_table(_upsert_constituents(target, snap), out)
    return spark.read.parquet(out)


def constituent_changes(spark, data_dir):
    """Added, removed and renamed symbols between snapshots."""
    return U.constituent_changes(read_table(spark, data_dir, "constituents"))


def universe_as_of(spark, data_dir, as_of=DEFAULT_AS_OF):
    """The universe in effect on a date."""
    return U.universe_as_of(read_table(spark, data_dir, "constituents"), as_of)


def universe_signals(spark, data_dir):
    """Rule 1/5 signals of universe members."""
    return U.universe_signals(S.rule1_and_5(_bars(spark, data_dir)), read_table(spark, data_dir, "constituents"))


def signals_with_names(spark, data_dir):
    """Rule 1/5 signals with the listed name and market of their day."""
    history = U.listing_history(read_table(spark, data_dir, "listing_feed"))
    return U.signals_with_names(S.rule1_and_5(_bars(spark, data_dir)), history)


# --- averages and trends ----------------------------------------------------

def scan_prices(spark, data_dir, symbols=None):
    """Stored bars, optionally for a list of symbols."""
    return scan_bars(_bars(spark, data_dir), symbols)


def sort_series(spark, data_dir, work_dir: str | None = None):
    """Stored bars numbered per symbol in date order, written sorted by symbol and date."""
    bars = _bars(spark, data_dir).select("symbol", "trade_date", "close")
    seq = F.row_number().over(I.series_window()).cast("int")
    numbered = bars.select("symbol", "trade_date", seq.alias("seq"), "close")
    out = f"{work_dir or new_work_dir(spark, 'sort_series')}/series"
    numbered.repartitionByRange("symbol", "trade_date").sortWithinPartitions("symbol", "trade_date").write.parquet(out)
    return spark.read.parquet(out)


def moving_averages(spark, data_dir):
    """Six moving averages per stored bar."""
    bars = _bars(spark, data_dir).select("symbol", "trade_date", "close")
    return I.moving_averages(bars)


def select_ma(spark, data_dir, ma="ma20"):
    """One chosen average per bar, where defined."""
    check_ma(ma)
    bars = I.moving_averages(_bars(spark, data_dir).select("symbol", "trade_date", "close"), windows=(int(ma[2:]),))
    return I.select_ma(bars, ma)


def ma_direction(spark, data_dir, ma="ma20"):
    """Direction of each defined average."""
    check_ma(ma)
    bars = I.moving_averages(_bars(spark, data_dir).select("symbol", "trade_date", "close"), windows=(int(ma[2:]),))
    return I.ma_direction(bars, ma)


def ma_side_flags(spark, data_dir):
    """Above/below flags of close against ma20."""
    bars = I.moving_averages(_bars(spark, data_dir).select("symbol", "trade_date", "close"), windows=(20,))
    return I.side_flags(bars).select("symbol", "trade_date", "close", "ma20", "above", "below")


def classify_trend(spark, data_dir, ma="ma20", lookback=5, decision=3):
    """Computed trend label of every bar."""
    return T.classify_trend(_bars(spark, data_dir), ma, lookback, decision)


def latest_window(spark, data_dir, ma="ma20", lookback=5):
    """Last L defined bars per symbol."""
    return T.latest_window(_bars(spark, data_dir), ma, lookback)


def latest_trend_rows(spark, data_dir, ma="ma20"):
    """Ten newest defined bars per symbol with their stored trend."""
    return T.latest_trend_rows(_bars(spark, data_dir), ma)


def latest_trend_report(spark, data_dir, ma="ma20"):
    """Console lines of each symbol's ten newest bars with a defined average and their stored trend."""
    return R.trend_rows_report(T.latest_trend_rows(_bars(spark, data_dir), ma))


def trend_summary(spark, data_dir, ma="ma20", lookback=5, decision=3):
    """Per-symbol trend summary."""
    return T.trend_summary(_bars(spark, data_dir), ma, lookback, decision)


def trend_summary_all_mas(spark, data_dir, lookback=5, decision=3):
    """Per-symbol trend summary under all six averages."""
    return T.trend_summary_all_mas(_bars(spark, data_dir), lookback, decision)


def trend_runs(spark, data_dir):
    """Runs of equal computed trend labels."""
    return T.trend_runs(_bars(spark, data_dir))


def trend_transitions(spark, data_dir):
    """Market-wide trend transition counts."""
    return T.trend_transitions(_bars(spark, data_dir))


def trend_parameter_sweep(spark, data_dir):
    """Trend label counts across averages, lookbacks and decisions."""
    return T.trend_parameter_sweep(_bars(spark, data_dir))


def stale_trend_audit(spark, data_dir):
    """Stored trend labels that disagree with a fresh computation."""
    return T.stale_trend_audit(_bars(spark, data_dir))


def update_trend(spark, data_dir, symbols=DEFAULT_TREND_SYMBOLS, ma="ma20", lookback=5, decision=3, work_dir=None):
    """Bar table with recomputed trends for chosen symbols, rewritten to a new location."""
    table = T.update_trend(_bars(spark, data_dir), list(symbols), ma, lookback, decision)
    out = f"{work_dir or new_work_dir(spark, 'update_trend')}/daily_bars"
    write_series(table, out)
    return spark.read.parquet(out)


def learn_stored_trend(spark, data_dir):
    """Held-out predictions of a model of the stored trend labels."""
    return _learn(_bars(spark, data_dir))


# --- signals ----------------------------------------------------------------

def eligible_rows(spark, data_dir, require_trend=False):
    """Bars the rules may see."""
    return S.eligible_rows(_bars(spark, data_dir), require_trend)


def prior_side_counts(spark, data_dir, require_trend=False):
    """Below/above counts over the previous 8 eligible bars."""
    return S.prior_side_counts(_bars(spark, data_dir), require_trend)


def lagged_sides(spark, data_dir, require_trend=False):
    """Sides over the previous 7 eligible bars."""
    return S.lagged_sides(_bars(spark, data_dir), require_trend)


def previous_trend(spark, data_dir, require_trend=False):
    """Trend of the previous eligible bar."""
    return S.previous_trend(_bars(spark, data_dir), require_trend)


def rule1_breakout(spark, data_dir, symbols=None):
    """Rule 1 buys."""
    return S.rule1_breakout(_bars(spark, data_dir), symbols)


def rule1_and_5(spark, data_dir, symbols=None):
    """Rule 1 buys and rule 5 sells."""
    return S.rule1_and_5(_bars(spark, data_dir), symbols)


def rule2_false_breakdown(spark, data_dir, tolerance=1, symbols=None):
    """Rule 2 buys for a dip of T rows."""
    return S.rule2_false_breakdown(_bars(spark, data_dir), tolerance, symbols)


def rule2_and_6(spark, data_dir, tolerance=1, symbols=None):
    """Rule 2 buys and rule 6 sells for a dip of T rows."""
    return S.rule2_and_6(_bars(spark, data_dir), tolerance, symbols)


def full_signal_scan(spark, data_dir):
    """Every rule for every symbol from computed trends."""
    return S.full_signal_scan(_bars(spark, data_dir))


def tolerance_sweep(spark, data_dir):
    """Rule 2/6 signal counts per dip length."""
    return S.tolerance_sweep(_bars(spark, data_dir))


def signals_newest_first(spark, data_dir):
    """Rule 1/5 signals ranked newest first."""
    return R.signals_newest_first(S.rule1_and_5(_bars(spark, data_dir)))


def latest_signals(spark, data_dir, n=10):
    """Ten most recent rule 1/5 signals per symbol."""
    return R.latest_signals(S.rule1_and_5(_bars(spark, data_dir)), n)


def signal_report(spark, data_dir):
    """Console summary lines of rule 1/5 signals."""
    return R.signal_report(S.rule1_and_5(_bars(spark, data_dir)))


def _written_json(spark, records: DataFrame, out: str) -> DataFrame:
    """Write ``records`` as JSON lines; return them as read back, with their key columns."""
    records.select("json").write.text(out)
    keys = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in records.schema if f.name != "json")
    return spark.read.text(out).select(F.from_json("value", keys).alias("key"), F.col("value").alias("json")).select("key.*", "json")


def export_signals_json(spark, data_dir, work_dir=None):
    """Rule 1/5 signals as JSON records, also written as JSON lines."""
    records = R.export_signals_json(S.rule1_and_5(_bars(spark, data_dir)))
    out = f"{work_dir or new_work_dir(spark, 'export_signals_json')}/signals"
    return _written_json(spark, records, out)


def export_trend_json(spark, data_dir, work_dir=None):
    """Trend summaries as JSON records, also written as JSON lines."""
    records = R.export_trend_json(T.trend_summary(_bars(spark, data_dir)))
    out = f"{work_dir or new_work_dir(spark, 'export_trend_json')}/trend_summary"
    return _written_json(spark, records, out)


def daily_signal_digest(spark, data_dir):
    """Per-day signal counts from the full scan."""
    return R.daily_signal_digest(S.full_signal_scan(_bars(spark, data_dir)))


def signal_counts_by_month(spark, data_dir):
    """Monthly signal counts from the full scan."""
    return R.signal_counts_by_month(S.full_signal_scan(_bars(spark, data_dir)))


def approx_signal_symbols(spark, data_dir):
    """Approximate distinct signalling symbols per month."""
    return R.approx_signal_symbols(S.full_signal_scan(_bars(spark, data_dir)))


def approx_ma_distance_quantiles(spark, data_dir):
    """Approximate quantiles of the distance of close from ma20."""
    return R.approx_ma_distance_quantiles(_bars(spark, data_dir))


def market_breadth(spark, data_dir):
    """Per-day counts of symbols above and below ma20."""
    return R.market_breadth(_bars(spark, data_dir))


def signal_outcomes(spark, data_dir):
    """Closes 5 and 20 rows after each rule 1/5 signal."""
    return R.signal_outcomes(_bars(spark, data_dir))


def latest_bar(spark, data_dir):
    """Newest traded bar per symbol."""
    return R.latest_bar(_bars(spark, data_dir))


def other_granville_rules(spark, data_dir, tolerance=2, distance=0.10):
    """Rule 3 and 4 buys and rule 7 and 8 sells."""
    return S.other_granville_rules(_bars(spark, data_dir), tolerance, distance)


def backtest_signals(spark, data_dir):
    """Every trade made by following the signals over the merged history, and its return."""
    return backtest.backtest_signals(L.reload_range(_bars(spark, data_dir), _responses(spark, data_dir), None, None))


def _merged_bars(spark, data_dir, work_dir):
    """The stored bars with everything landed merged in, written once for jobs that read them several times."""
    merged = L.reload_range(_bars(spark, data_dir), _responses(spark, data_dir), None, None)
    return spark.read.parquet(write_series(merged, f"{work_dir}/daily_bars"))


def walk_forward_trend_settings(spark, data_dir, work_dir=None):
    """For each year, the trend setting that had earned most before it, and what it then earned."""
    work = work_dir or new_work_dir(spark, "walk_forward_trend_settings")
    return backtest.walk_forward_trend_settings(_merged_bars(spark, data_dir, work))


def strategy_curve(spark, data_dir, work_dir=None):
    """Day by day, what a portfolio that follows every trade would be worth, next to the whole market."""
    return backtest.strategy_curve(_merged_bars(spark, data_dir, work_dir or new_work_dir(spark, "strategy_curve")))


def momentum_indicators(spark, data_dir):
    """Stochastic K and D, relative strength and MACD of every bar of the merged history."""
    return charts.momentum_indicators(L.reload_range(_bars(spark, data_dir), _responses(spark, data_dir), None, None))


def period_bars(spark, data_dir):
    """Weekly and monthly bars of the merged history with their moving averages."""
    return charts.period_bars(L.reload_range(_bars(spark, data_dir), _responses(spark, data_dir), None, None))


def comoving_symbols(spark, data_dir, work_dir=None):
    """For every symbol, the ten others whose returns over the merged history move most closely with its own."""
    return comovement.comoving_symbols(_merged_bars(spark, data_dir, work_dir or new_work_dir(spark, "comoving_symbols")))


def repeated_price_shapes(spark, data_dir, work_dir=None):
    """For each symbol's latest 20 closes, the ten likeliest past charts of the merged history and what followed."""
    return shapes.repeated_price_shapes(_merged_bars(spark, data_dir, work_dir or new_work_dir(spark, "repeated_price_shapes")))


def price_change_points(spark, data_dir, penalty=legs.PENALTY):
    """The trend legs of every symbol's merged history, and how late its trend labels noticed each one."""
    merged = L.reload_range(_bars(spark, data_dir), _responses(spark, data_dir), None, None)
    return legs.price_change_points(merged, penalty)


def signal_revisions(spark, data_dir, work_dir=None):
    """Signals that each month's end added to those known before, or withdrew."""
    work = work_dir or new_work_dir(spark, "signal_revisions")
    return revisions.signal_revisions(spark, _bars(spark, data_dir), _responses(spark, data_dir), work)


def forecast_signal_gains(spark, data_dir, work_dir=None):
    """The learned chance that each signal of the merged history pays; each year's error goes to ``errors``."""
    work = work_dir or new_work_dir(spark, "forecast_signal_gains")
    merged = L.reload_range(_bars(spark, data_dir), _responses(spark, data_dir), None, None)
    signals = spark.read.parquet(write_table(forecast.signal_features(merged), f"{work}/signals"))
    forecasts = spark.read.parquet(write_table(forecast.forecast_signal_gains(signals), f"{work}/forecasts"))
    write_table(forecast.forecast_errors(forecasts), f"{work}/errors")
    return forecasts


def ma_crossovers(spark, data_dir):
    """Dates on which a short average crosses a longer one."""
    return I.ma_crossovers(_bars(spark, data_dir))


# --- merges and loads -------------------------------------------------------

def upsert_prices(spark, data_dir, work_dir=None):
    """Stored bars with the landed bars merged in, written to a new location."""
    merged = _upsert_prices(_bars(spark, data_dir), _landed_bars(spark, data_dir))
    out = f"{work_dir or new_work_dir(spark, 'upsert_prices')}/daily_bars"
    write_series(merged, out)
    return spark.read.parquet(out)


def table_roundtrip(spark, data_dir, root=None):
    """Create or reset the stored tables, fill them and read both back."""
    tables = L.fill_tables(
        spark,
        _bars(spark, data_dir),
        read_table(spark, data_dir, "constituents"),
        root or new_work_dir(spark, "table_roundtrip"),
    )
    return L.stored_rows(spark, tables)


def ingest_history(spark, data_dir, snapshot_date=DEFAULT_SNAPSHOT_DATE, work_dir=None):
    """End-to-end load of the landed responses into the bar table."""
    result = L.ingest_history(
        spark,
        _responses(spark, data_dir),
        _bars(spark, data_dir),
        read_table(spark, data_dir, "listing_feed"),
        read_table(spark, data_dir, "constituents"),
        work_dir or new_work_dir(spark, "ingest_history"),
        snapshot_date,
    )
    return spark.read.parquet(result.bars_path)


def resume_load(spark, data_dir, work_dir=None):
    """The bar table after the loads that stopped part way are finished."""
    result = L.resume_load(
        spark,
        read_table(spark, data_dir, "load_runs"),
        _responses(spark, data_dir),
        _bars(spark, data_dir),
        work_dir or new_work_dir(spark, "resume_load"),
    )
    return spark.read.parquet(result.bars_path)


def reload_range(spark, data_dir, start_month=DEFAULT_RELOAD[0], end_month=DEFAULT_RELOAD[1]):
    """Bar table after reloading a month range."""
    return L.reload_range(_bars(spark, data_dir), _responses(spark, data_dir), start_month, end_month)


def incremental_refresh(spark, data_dir):
    """Bar table after applying every incremental run in order."""
    return L.incremental_refresh(_bars(spark, data_dir), read_table(spark, data_dir, "load_runs"), _responses(spark, data_dir))


def monthly_backfill_replay(spark, data_dir, state_dir=None):
    """Bar table rebuilt month by month, with per-month state written."""
    state = state_dir or new_work_dir(spark, "monthly_backfill_replay")
    return L.monthly_backfill_replay(spark, _bars(spark, data_dir), _responses(spark, data_dir), state)


# --- streams ----------------------------------------------------------------

def _stream(spark, data_dir, landing_dir=None):
    if landing_dir:
        return response_stream(spark, landing_dir, max_files_per_trigger=1)
    # As a pattern the path finds the table whether it is one file or a folder of part files.
    return response_stream(spark, table_path(data_dir, "exchange_responses").removesuffix("t") + "[t]")


def streaming_ingest(spark, data_dir, landing_dir=None, work_dir=None):
    """Bar table kept current by the response stream (final state)."""
    work = work_dir or new_work_dir(spark, "streaming_ingest")
    bars, _ = run_streaming_ingest(spark, _stream(spark, data_dir, landing_dir), _bars(spark, data_dir), work)
    return bars


def streaming_signals(spark, data_dir, landing_dir=None, work_dir=None):
    """Granville signals kept current by the response stream (final state)."""
    work = work_dir or new_work_dir(spark, "streaming_signals")
    _, signals = run_streaming_ingest(
        spark, _stream(spark, data_dir, landing_dir), _bars(spark, data_dir), work, with_signals=True
    )
    return signals


def streaming_fetch_health(spark, data_dir, landing_dir=None, work_dir=None):
    """Hourly fetch health over the response stream (final state)."""
    work = work_dir or new_work_dir(spark, "streaming_fetch_health")
    return run_fetch_health(spark, _stream(spark, data_dir, landing_dir), work)


def streaming_latest_polls(spark, data_dir, landing_dir=None, work_dir=None):
    """Newest intraday version of each polled day's bar (final state)."""
    work = work_dir or new_work_dir(spark, "streaming_latest_polls")
    runs = read_table(spark, data_dir, "load_runs").where(F.col("run_kind") == "poll")
    return run_latest_polls(spark, _stream(spark, data_dir, landing_dir), runs, work)


def stalled_run_alerts(spark, data_dir, landing_dir=None, work_dir=None):
    """Load runs that fell silent before they had tried all their symbol-months (final state)."""
    work = work_dir or new_work_dir(spark, "stalled_run_alerts")
    return run_stalled_run_alerts(spark, _stream(spark, data_dir, landing_dir), read_table(spark, data_dir, "load_runs"), work)


def intraday_restatement_log(spark, data_dir):
    """How each polled day's figures moved across polls, and what changed after the close."""
    return intraday_log(_responses(spark, data_dir), read_table(spark, data_dir, "load_runs"))

