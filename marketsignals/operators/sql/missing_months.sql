-- Requested pairs without a usable response from their own run.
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
stats AS (
    SELECT run_id, symbol, month, CAST(count(DISTINCT response_id) AS INTEGER) AS attempts,
        arg_max_null(http_status, attempt * 1000000000000 + response_id) AS last_status, bool_or(usable) AS any_usable
    FROM parsed GROUP BY ALL
)
SELECT m.run_id, m.symbol, m.month, coalesce(s.attempts, 0) AS attempts, CAST(s.last_status AS INTEGER) AS last_status
FROM manifest m LEFT JOIN stats s USING (run_id, symbol, month)
WHERE NOT coalesce(s.any_usable, false)
