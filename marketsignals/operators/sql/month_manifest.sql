-- Requested (symbol, month) pairs of every run with the yyyyMM01 request key.
WITH manifest AS (
    SELECT DISTINCT run_id, symbol, CAST(m AS DATE) AS month
    FROM (SELECT run_id, unnest(symbols) AS symbol, start_month, end_month FROM load_runs)
    CROSS JOIN LATERAL (SELECT unnest(generate_series(CAST(start_month AS TIMESTAMP), CAST(end_month AS TIMESTAMP), INTERVAL 1 MONTH)) AS m)
    WHERE symbol IS NOT NULL AND trim(symbol) <> '' AND end_month >= start_month
)
SELECT run_id, symbol, month, strftime(month, '%Y%m%d') AS request_key FROM manifest
