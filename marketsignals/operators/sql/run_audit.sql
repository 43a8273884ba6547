-- Per run: duration, stop state, inverted range, responses landed and those landed after it finished.
WITH resp AS (SELECT DISTINCT response_id, run_id, fetched_at FROM exchange_responses)
SELECT r.run_id, r.run_kind,
    (epoch_us(r.finished_at) - epoch_us(r.started_at)) / 1e6 AS duration_seconds,
    r.finished_at IS NULL AS stopped, r.end_month < r.start_month AS inverted,
    count(x.response_id) AS responses, min(x.fetched_at) AS first_fetch, max(x.fetched_at) AS last_fetch,
    count(CASE WHEN x.fetched_at > r.finished_at THEN 1 END) AS late
FROM load_runs r LEFT JOIN resp x ON x.run_id = r.run_id
GROUP BY r.run_id, r.run_kind, r.started_at, r.finished_at, r.start_month, r.end_month
