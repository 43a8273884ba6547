"""Intraday restatement log of polled symbols.

Some funds are polled through the trading day, and each poll lands a
month-to-date body. For every symbol that poll runs fetched, every usable
response (polls, and later re-fetches by other runs) is cleaned on its own,
and each trading day's versions are lined up by fetch time: what changed
from the previous version, whether the version was fetched after the close,
and whether it restated figures after the close. A day's versions are
bounded by the number of fetches of its month, so the per-(symbol, day)
window stays small however long the history grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .bars import parse_rows, split_parsed
from .responses import cells_frame, landed, payload_elements

# The exchange's regular session closes at 13:30 Taipei time, 05:30 UTC.
CLOSE_UTC_MINUTES = 5 * 60 + 30
TRACKED = ("shares", "turnover", "open", "high", "low", "close", "change", "trades")


def intraday_restatement_log(responses: DataFrame, load_runs: DataFrame) -> DataFrame:
    """One row per (symbol, trade_date, version) of polled symbols, with changes against the previous version."""
    runs = load_runs.select("run_id", "run_kind")
    polls = runs.where(F.col("run_kind") == "poll").select("run_id")
    polled = responses.select("run_id", "symbol").join(polls, "run_id").select("symbol").distinct()
    light = landed(responses, with_rows=True).join(runs, "run_id")
    chosen = light.where(F.col("usable")).join(polled, "symbol", "left_semi").dropDuplicates(["response_id"])
    carry = ("fetched_at", "run_kind")
    elements = payload_elements(chosen, carry=carry)
    accepted, _ = split_parsed(parse_rows(cells_frame(elements, carry=carry)), carry=carry)
    # Within one body the first position of a date counts.
    first = F.row_number().over(Window.partitionBy("response_id", "trade_date").orderBy("position"))
    rows = accepted.withColumn("_first", first).where(F.col("_first") == 1)
    w = Window.partitionBy("symbol", "trade_date").orderBy("fetched_at", "response_id")
    out = rows.withColumn("version", F.row_number().over(w).cast("int"))
    for c in TRACKED:
        out = out.withColumn(f"prev_{c}", F.lag(c).over(w))
    diffs = F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"prev_{c}")), F.lit(c)) for c in TRACKED])
    close_at = F.timestamp_micros(
        (F.unix_date("trade_date").cast("bigint") * 1440 + CLOSE_UTC_MINUTES) * F.lit(60_000_000)
    )
    last = F.count(F.lit(1)).over(Window.partitionBy("symbol", "trade_date"))
    out = out.withColumn(
        "changed", F.when(F.col("version") > 1, F.filter(diffs, lambda x: x.isNotNull())).otherwise(F.array().cast("array<string>"))
    )
    out = out.withColumn("after_close", F.col("fetched_at") >= close_at)
    return out.select(
        "symbol",
        "trade_date",
        "version",
        "fetched_at",
        "response_id",
        "run_kind",
        "shares",
        "turnover",
        "close",
        "trades",
        F.col("prev_shares"),
        F.col("prev_close"),
        "changed",
        "after_close",
        (F.col("after_close") & (F.size("changed") > 0)).alias("restated_after_close"),
        (F.col("version") == last).alias("is_final"),
    )
