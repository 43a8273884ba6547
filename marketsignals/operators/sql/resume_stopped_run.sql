-- Pairs still to fetch for each stopped run, counting runs started at or after it.
WITH resp AS (SELECT DISTINCT * FROM exchange_responses),
light AS (
    SELECT *,
        CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS json_object
    FROM resp
),
light2 AS (
    SELECT *, coalesce(http_status = 200, false) AND json_object AS usable FROM light
),
parsed AS (
    SELECT *,
        CASE WHEN usable AND json_type(body, '$.stat') = 'VARCHAR' THEN json_extract_string(body, '$.stat') END AS stat,
        CASE WHEN usable THEN CASE WHEN json_type(body, '$.data') = 'ARRAY' THEN json_array_length(body, '$.data') ELSE 0 END END AS data_rows
    FROM light2
),
manifest AS (
    SELECT DISTINCT run_id, symbol, CAST(m AS DATE) AS month
    FROM (SELECT run_id, unnest(symbols) AS symbol, start_month, end_month FROM load_runs)
    CROSS JOIN LATERAL (SELECT unnest(generate_series(CAST(start_month AS TIMESTAMP), CAST(end_month AS TIMESTAMP), INTERVAL 1 MONTH)) AS m)
    WHERE symbol IS NOT NULL AND trim(symbol) <> '' AND end_month >= start_month
),
done AS (
    SELECT p.symbol, p.month, r.started_at FROM parsed p JOIN load_runs r USING (run_id) WHERE p.usable
)
SELECT m.run_id, m.symbol, m.month
FROM manifest m JOIN load_runs r ON r.run_id = m.run_id AND r.finished_at IS NULL
WHERE NOT EXISTS (SELECT 1 FROM done d WHERE d.symbol = m.symbol AND d.month = m.month AND d.started_at >= r.started_at)
