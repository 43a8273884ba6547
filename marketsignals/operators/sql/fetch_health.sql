-- Per UTC fetch day and endpoint: responses, usable, not found, server errors, failed connections, bad bodies.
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
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_day, attempt, count(*) AS responses,
    count(CASE WHEN usable THEN 1 END) AS usable,
    count(CASE WHEN http_status = 404 THEN 1 END) AS not_found,
    count(CASE WHEN http_status BETWEEN 500 AND 599 THEN 1 END) AS server_error,
    count(CASE WHEN http_status IS NULL THEN 1 END) AS no_connection,
    count(CASE WHEN http_status = 200 AND NOT json_object THEN 1 END) AS bad_body,
    count(CASE WHEN usable THEN 1 END) / count(*) AS usable_share
FROM parsed GROUP BY ALL
