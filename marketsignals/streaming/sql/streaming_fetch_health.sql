-- Hourly fetch health per endpoint by fetch time (UTC), copies counted once.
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
)
SELECT CAST(date_trunc('hour', timezone('UTC', fetched_at)) AS TIMESTAMP) AS window_start, attempt,
    count(*) AS responses, count(CASE WHEN usable THEN 1 END) AS usable,
    count(CASE WHEN http_status IS NULL OR http_status <> 200 THEN 1 END) AS failed,
    count(CASE WHEN http_status = 200 AND NOT json_object THEN 1 END) AS bad_body
FROM parsed GROUP BY ALL
