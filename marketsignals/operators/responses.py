"""Landed exchange responses: usability, endpoint choice, payload rows, run manifests.

Each HTTP attempt of the loader is one landed row. A response is *usable*
when its status is 200 and its body is a JSON object. Per (run, symbol, month)
a run uses its first usable endpoint (smallest attempt); across runs the
choice with the latest fetch wins. A usable body whose ``stat`` is not ``OK``
is an empty month, not a missing one.

Bodies are the heavy column. One scan parses each of them into light columns
(ids, status, ``stat``, row count) and, where payload rows are wanted, their
cells. Choices are aggregations that carry the cells along, so a body is read
once and never shuffled, and partial aggregation leaves one candidate per task
and month. Exact copies of a landed row share ``response_id``; choices are
idempotent under copies, and counts use distinct ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import computed_once, data_of, is_object, month_start, parsed, rows_of, stat_of, strip_space, usable_variant, utc_day

LIGHT_COLUMNS = ("response_id", "run_id", "symbol", "month", "attempt", "http_status", "fetched_at")
CELL_COLUMNS = tuple(f"c{i}" for i in range(9))


def landed(responses: DataFrame, with_rows: bool = False) -> DataFrame:
    """One light row per landed row: ids, status, usability, ``stat`` and the number of data elements.

    The body is parsed once into a VARIANT column that every flag reads. With
    ``with_rows`` the data elements of usable ``OK`` bodies follow as ``rows``,
    an array of cell texts each.
    """
    v = F.col("_v")
    data = data_of(v)
    ok = usable_variant(F.col("http_status"), v)
    rows = [F.when(ok & (stat_of(v) == "OK"), rows_of("body", v)).alias("rows")] if with_rows else []
    light = responses.select(*LIGHT_COLUMNS, parsed("body").alias("_v"), *(["body"] if with_rows else [])).select(
        *LIGHT_COLUMNS,
        ok.alias("usable"),
        is_object(v).alias("json_object"),
        F.when(ok, stat_of(v)).alias("stat"),
        F.when(ok, F.when(data.isNotNull(), F.size(data)).otherwise(0)).cast("int").alias("data_rows"),
        *rows,
    )
    return computed_once(light, "usable", "stat")


def distinct_landed(responses: DataFrame) -> DataFrame:
    """Light rows with exact copies removed (one row per ``response_id``)."""
    return landed(responses).dropDuplicates(["response_id"])


def _carried(light: DataFrame) -> list[str]:
    return ["stat", "data_rows", *(c for c in light.columns if c == "rows")]


def run_choices(light: DataFrame) -> DataFrame:
    """Per (run_id, symbol, month): the usable response with the smallest attempt (ties: smallest id)."""
    pick = F.struct("response_id", "attempt", "fetched_at", *_carried(light))
    return (
        light.where(F.col("usable"))
        .groupBy("run_id", "symbol", "month")
        .agg(F.min_by(pick, F.struct("attempt", "response_id")).alias("c"))
        .select("run_id", "symbol", "month", "c.*")
    )


def select_responses(responses: DataFrame) -> DataFrame:
    """Per (symbol, month), the response the load uses: each run's first usable endpoint, newest run's choice overall.

    Columns: symbol, month, response_id, run_id, attempt, fetched_at, stat, data_rows.
    """
    return select_from_landed(landed(responses))


def select_from_landed(light: DataFrame) -> DataFrame:
    """``select_responses`` over the output of ``landed``, with its ``rows`` if it has them."""
    choices = run_choices(light)
    pick = F.struct("response_id", "run_id", "attempt", "fetched_at", *_carried(light))
    return (
        choices.groupBy("symbol", "month")
        .agg(F.max_by(pick, F.struct("fetched_at", "response_id")).alias("c"))
        .select("symbol", "month", "c.*")
    )


def choices_at_cuts(light: DataFrame) -> DataFrame:
    """``select_from_landed`` as it was at the end of every month (UTC) in which it changed.

    A response counts from ``known_at``, the first day of the month after its
    fetch, up to the cut ``until`` which another one takes over (NULL: none does).
    """
    run = ["run_id", "symbol", "month"]
    known_at = F.add_months(month_start(utc_day("fetched_at")), 1)
    pick = F.struct("response_id", "run_id", "attempt", "fetched_at", *_carried(light))
    order = F.struct("attempt", "response_id")
    first = light.where("usable").groupBy(*run, known_at.alias("known_at")).agg(
        F.min_by(pick, order).alias("c"), F.min(order).alias("_order")
    )
    earlier = Window.partitionBy(*run).orderBy("known_at").rowsBetween(Window.unboundedPreceding, -1)
    # A run keeps its choice until a preferred endpoint answers. What it then takes was fetched
    # after all that counted at earlier cuts, so the newest new choice of a month is the one to use.
    new = first.withColumn("_kept", F.min("_order").over(earlier)).where("_kept IS NULL OR _order < _kept")
    following = F.lead("known_at").over(Window.partitionBy("symbol", "month").orderBy("known_at"))
    return (
        new.groupBy("symbol", "month", "known_at")
        .agg(F.max_by("c", F.struct("c.fetched_at", "c.response_id")).alias("c"))
        .select("symbol", "month", "known_at", following.alias("until"), "c.*")
    )


def payload_elements(chosen: DataFrame, carry=()) -> DataFrame:
    """Every ``data`` element of the chosen responses whose ``stat`` is exactly ``OK``.

    ``chosen`` holds (symbol, month, response_id, rows), one per response (see
    ``landed``), plus any ``carry`` columns passed through. Returns symbol, month,
    response_id, position, cells (NULL when the element is not an array) and
    ``short`` (fewer than 9 cells or not an array).
    """
    exploded = chosen.select(
        "symbol", "month", "response_id", *carry, F.posexplode("rows").alias("position", "cells")
    )
    cells = F.col("cells")
    return exploded.select(
        "symbol",
        "month",
        "response_id",
        *carry,
        F.col("position").cast("int").alias("position"),
        cells.alias("cells"),
        (cells.isNull() | (F.size(cells) < 9)).alias("short"),
    )


def cells_frame(elements: DataFrame, carry=()) -> DataFrame:
    """Payload rows of at least 9 cells as positional text columns c0..c8 (extra cells ignored)."""
    return elements.where(~F.col("short")).select(
        "symbol", "month", "response_id", *carry, "position", *[F.col("cells")[i].alias(f"c{i}") for i in range(9)]
    )


def selected_elements(responses: DataFrame) -> DataFrame:
    """``payload_elements`` of the responses that the load uses."""
    return payload_elements(select_from_landed(landed(responses, with_rows=True)))


def flatten_payloads(responses: DataFrame) -> DataFrame:
    """One row per data row (>= 9 cells) of every selected response whose stat is ``OK``."""
    return cells_frame(selected_elements(responses))


def month_manifest(load_runs: DataFrame) -> DataFrame:
    """Each run's requested (symbol, month) pairs with the ``yyyyMM01`` request key.

    An inverted range contributes nothing; NULL or blank symbols are skipped;
    symbols are kept exactly as written.
    """
    months = F.when(
        F.col("end_month") >= F.col("start_month"),
        F.sequence(F.col("start_month"), F.col("end_month"), F.expr("INTERVAL 1 MONTH")),
    )
    symbols = F.array_distinct(F.filter(F.col("symbols"), lambda s: s.isNotNull() & (strip_space(s) != "")))
    return (
        load_runs.select("run_id", F.explode(symbols).alias("symbol"), months.alias("_months"))
        .select("run_id", "symbol", F.explode("_months").alias("month"))
        .withColumn("request_key", F.date_format("month", "yyyyMMdd"))
    )


def _pair_stats(light: DataFrame) -> DataFrame:
    """Per (run_id, symbol, month): distinct attempts landed, last status, any usable."""
    return light.groupBy("run_id", "symbol", "month").agg(
        F.countDistinct("response_id").cast("int").alias("attempts"),
        F.max_by("http_status", F.struct("attempt", "response_id")).alias("last_status"),
        F.max(F.col("usable").cast("int")).alias("_any_usable"),
    )


def missing_months(load_runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Requested (run, symbol, month) pairs for which that run landed no usable response."""
    stats = _pair_stats(landed(responses))
    pairs = month_manifest(load_runs).select("run_id", "symbol", "month")
    joined = pairs.join(stats, ["run_id", "symbol", "month"], "left")
    return joined.where(F.coalesce(F.col("_any_usable"), F.lit(0)) == 0).select(
        "run_id",
        "symbol",
        "month",
        F.coalesce(F.col("attempts"), F.lit(0)).cast("int").alias("attempts"),
        F.col("last_status").cast("int").alias("last_status"),
    )


def resume_stopped_run(load_runs: DataFrame, responses: DataFrame) -> DataFrame:
    """For each stopped run, the (symbol, month) pairs still to fetch.

    A pair is done when that run, or any run started at or after it, landed a
    usable response for it. The usable side is pre-aggregated to the latest
    start time per (symbol, month), so the check is one equi-join.
    """
    runs = load_runs.select("run_id", "started_at", "finished_at")
    usable_starts = (
        landed(responses)
        .where(F.col("usable"))
        .select("run_id", "symbol", "month")
        .join(runs.select("run_id", "started_at"), "run_id")
        .groupBy("symbol", "month")
        .agg(F.max("started_at").alias("_latest_start"))
    )
    stopped = runs.where(F.col("finished_at").isNull()).select("run_id", F.col("started_at").alias("_run_start"))
    pairs = month_manifest(load_runs).select("run_id", "symbol", "month").join(stopped, "run_id")
    joined = pairs.join(usable_starts, ["symbol", "month"], "left")
    done = F.coalesce(F.col("_latest_start") >= F.col("_run_start"), F.lit(False))
    return joined.where(~done).select("run_id", "symbol", "month")


def stopped_pairs(load_runs: DataFrame) -> DataFrame:
    """The (symbol, month) pairs that stopped runs requested; ``since`` is the first such run's start."""
    stopped = load_runs.where(F.col("finished_at").isNull())
    return (
        month_manifest(stopped)
        .join(stopped.select("run_id", "started_at"), "run_id")
        .groupBy("symbol", "month")
        .agg(F.min("started_at").alias("since"))
    )


def resumed_choices(load_runs: DataFrame, light: DataFrame) -> DataFrame:
    """Per pair of ``stopped_pairs``, the response that finishing the stopped runs uses.

    What any stopped run landed is kept. Only a pair without a usable response
    from them is ``resumed``: it takes the choice of the finished runs that
    started no earlier than a stopped run requesting it. ``light`` is the output
    of ``landed``. Pairs that nothing completes are absent.
    """
    runs = load_runs.select("run_id", "started_at", F.col("finished_at").isNull().alias("_stopped")).distinct()
    pick = F.struct("response_id", "run_id", "attempt", "fetched_at", (~F.col("_stopped")).alias("resumed"), *_carried(light))
    return (
        run_choices(light)
        .join(runs, "run_id")
        .join(stopped_pairs(load_runs), ["symbol", "month"])
        .where(F.col("_stopped") | (F.col("started_at") >= F.col("since")))
        .groupBy("symbol", "month")
        .agg(F.max_by(pick, F.struct("_stopped", "fetched_at", "response_id")).alias("c"))
        .select("symbol", "month", "c.*")
    )


def run_audit(load_runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Per run: duration, stop state, inverted range, responses landed and those landed after it finished."""
    runs = load_runs.select("run_id", "run_kind", "started_at", "finished_at", "start_month", "end_month")
    light = responses.select("response_id", "run_id", "fetched_at").dropDuplicates(["response_id"])
    finished = runs.select("run_id", "finished_at")
    per_run = (
        light.join(finished, "run_id", "left")
        .groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("responses"),
            F.min("fetched_at").alias("first_fetch"),
            F.max("fetched_at").alias("last_fetch"),
            F.count(F.when(F.col("fetched_at") > F.col("finished_at"), 1)).alias("late"),
        )
    )
    out = runs.join(per_run, "run_id", "left")
    micros = F.unix_micros("finished_at") - F.unix_micros("started_at")
    return out.select(
        "run_id",
        "run_kind",
        (micros / F.lit(1_000_000.0)).alias("duration_seconds"),
        F.col("finished_at").isNull().alias("stopped"),
        (F.col("end_month") < F.col("start_month")).alias("inverted"),
        F.coalesce(F.col("responses"), F.lit(0)).cast("bigint").alias("responses"),
        "first_fetch",
        "last_fetch",
        F.coalesce(F.col("late"), F.lit(0)).cast("bigint").alias("late"),
    )


def fetch_health(responses: DataFrame) -> DataFrame:
    """Per (UTC fetch day, endpoint): successes, not-found, server errors, failed connections, bad bodies."""
    light = distinct_landed(responses)
    s = F.col("http_status")
    return (
        light.groupBy(utc_day("fetched_at").alias("fetch_day"), "attempt")
        .agg(
            F.count(F.lit(1)).alias("responses"),
            F.count(F.when(F.col("usable"), 1)).alias("usable"),
            F.count(F.when(s == 404, 1)).alias("not_found"),
            F.count(F.when(s.between(500, 599), 1)).alias("server_error"),
            F.count(F.when(s.isNull(), 1)).alias("no_connection"),
            F.count(F.when((s == 200) & ~F.col("json_object"), 1)).alias("bad_body"),
        )
        .withColumn("usable_share", F.col("usable") / F.col("responses"))
    )


def duplicate_landings(responses: DataFrame) -> DataFrame:
    """Response ids landed on more than one row, with the number of copies."""
    return (
        responses.groupBy("response_id")
        .agg(F.count(F.lit(1)).cast("int").alias("copies"))
        .where(F.col("copies") > 1)
    )


def symbol_gap_report(load_runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Per symbol, stretches of consecutive requested months for which no run got a usable response.

    ``attempts`` counts the distinct responses landed for these months and
    ``last_fetched_at`` is the newest of them.
    """
    requested = month_manifest(load_runs).select("symbol", "month").distinct()
    tried = (
        landed(responses)
        .groupBy("symbol", "month")
        .agg(
            F.countDistinct("response_id").alias("attempts"),
            F.max("fetched_at").alias("last_fetched_at"),
            F.max(F.col("usable").cast("int")).alias("_usable"),
        )
    )
    number = F.year("month") * 12 + F.month("month")
    order = Window.partitionBy("symbol").orderBy("month")
    return (
        requested.join(tried, ["symbol", "month"], "left")
        .where(F.coalesce(F.col("_usable"), F.lit(0)) == 0)
        .withColumn("_gap", number - F.row_number().over(order))
        .groupBy("symbol", "_gap")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.count(F.lit(1)).cast("int").alias("months"),
            F.sum(F.coalesce(F.col("attempts"), F.lit(0))).cast("bigint").alias("attempts"),
            F.max("last_fetched_at").alias("last_fetched_at"),
        )
        .drop("_gap")
    )
