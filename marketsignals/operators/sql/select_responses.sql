-- The response used per (symbol, month): each run's first usable endpoint, the latest run's choice.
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
run_choice AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, symbol, month ORDER BY attempt, response_id) AS rn FROM parsed WHERE usable
    ) WHERE rn = 1
),
selected AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, month ORDER BY fetched_at DESC, response_id DESC) AS rn2 FROM run_choice
    ) WHERE rn2 = 1
)
SELECT symbol, month, response_id, run_id, attempt, fetched_at, stat, CAST(data_rows AS INTEGER) AS data_rows FROM selected
