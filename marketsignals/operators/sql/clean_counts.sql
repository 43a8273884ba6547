-- Distinct number cells parsed as counts truncated toward zero.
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
),
ok_bodies AS (SELECT * FROM selected WHERE stat = 'OK'),
elements AS (
    SELECT symbol, month, response_id, position, json_extract(body, '$.data[' || position || ']') AS e
    FROM (SELECT *, unnest(range(CAST(data_rows AS BIGINT))) AS position FROM ok_bodies)
),
element_cells AS (
    SELECT *, CASE WHEN json_type(e) = 'ARRAY' THEN json_array_length(e) ELSE 0 END AS ncell FROM elements
),
flat AS (
    SELECT symbol, month, response_id, CAST(position AS INTEGER) AS position,
        json_extract_string(e, '$[0]') AS c0, json_extract_string(e, '$[1]') AS c1, json_extract_string(e, '$[2]') AS c2, json_extract_string(e, '$[3]') AS c3, json_extract_string(e, '$[4]') AS c4, json_extract_string(e, '$[5]') AS c5, json_extract_string(e, '$[6]') AS c6, json_extract_string(e, '$[7]') AS c7, json_extract_string(e, '$[8]') AS c8
    FROM element_cells WHERE ncell >= 9
),
raws AS (SELECT c1 AS raw FROM flat UNION SELECT c2 AS raw FROM flat UNION SELECT c3 AS raw FROM flat UNION SELECT c4 AS raw FROM flat UNION SELECT c5 AS raw FROM flat UNION SELECT c6 AS raw FROM flat UNION SELECT c7 AS raw FROM flat UNION SELECT c8 AS raw FROM flat),
t AS (SELECT raw, CASE WHEN regexp_replace(raw, '^[\s\x{3000}\x{00a0}]+|[\s\x{3000}\x{00a0}]+$', '', 'g') IN ('', '--', '---', '----', 'X0.00', '除權息', '除息', '除權', 'null', 'None') THEN NULL WHEN regexp_matches(regexp_replace(translate(regexp_replace(raw, '^[\s\x{3000}\x{00a0}]+|[\s\x{3000}\x{00a0}]+$', '', 'g'), '▼▽', '--'), '[, ▲△+]', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN regexp_replace(translate(regexp_replace(raw, '^[\s\x{3000}\x{00a0}]+|[\s\x{3000}\x{00a0}]+$', '', 'g'), '▼▽', '--'), '[, ▲△+]', '', 'g') END AS txt FROM raws)
SELECT raw, try_cast(trunc(try_cast(txt AS DECIMAL(38,18))) AS BIGINT) AS count FROM t
