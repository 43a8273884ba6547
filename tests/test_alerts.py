"""Alerts on silent load runs, batch by batch, against a plain reading of the rules over invented landings."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from marketsignals.schemas import LOAD_RUNS
from marketsignals.streaming.alerts import StalledRunAlerts

T0 = dt.datetime(2024, 3, 5, 1, 0)
MONTHS = [dt.date(2024, m, 1) for m in range(1, 5)]
PATIENCE = dt.timedelta(minutes=5)


def expected(runs, landed):
    found, latest = set(), max((row[3] for row in landed), default=T0)
    for run_id, _, started, _, first, last, symbols in runs:
        requests = {(s, m) for s in symbols for m in MONTHS if first <= m <= last}
        own = [row for row in landed if row[0] == run_id]
        moments = sorted({started, *(row[3] for row in own)})
        for moment, following in zip(moments, [*moments[1:], None], strict=True):
            still_open = requests - {row[1:3] for row in own if row[3] <= moment}
            if still_open and latest > moment + PATIENCE and (following is None or following > moment + PATIENCE):
                found.add((run_id, moment, len(still_open), following))
    return found


def test_silent_runs_are_reported_after_every_batch(spark):
    chance = random.Random(8)
    runs = [
        (n, "backfill", T0 + dt.timedelta(minutes=7 * n), None, MONTHS[n % 2], MONTHS[3 if n != 4 else 0], ["1101", "2330"])
        for n in range(9)
    ]
    landed = []
    for run_id, _, started, *_ in runs[:7]:
        time = started
        for _ in range(chance.randint(2, 14)):
            time += dt.timedelta(minutes=chance.choice([0, 1, 2, 5, 6, 11]))
            landed.append((run_id, chance.choice(["1101", "2330", "02330"]), chance.choice(MONTHS), time))
    landed.sort(key=lambda row: row[3])
    watcher = StalledRunAlerts(spark, spark.createDataFrame(runs, LOAD_RUNS), tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert watcher.alerts().count() == 0
    half = len(landed) // 2
    # The second batch repeats a row, and the last one is run again after a stop.
    for batch_id, (start, end) in enumerate([(0, half), (half - 1, len(landed)), (half - 1, len(landed))]):
        watcher(spark.createDataFrame(landed[start:end], StalledRunAlerts.columns), min(batch_id, 1))
        rows = watcher.alerts().collect()
        assert len(rows) == len({tuple(r) for r in rows}) and {tuple(r) for r in rows} == expected(runs, landed[:end])
    assert {r["run_id"] for r in rows} > {8} and any(r["resumed_at"] for r in rows)
