-- Parsed payload rows that break the bar table's key, not-null, length or precision limits.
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
texts AS (
    SELECT symbol AS symbol_raw, replace(regexp_replace(symbol, '^[\s\x{3000}\x{00a0}]+|[\s\x{3000}\x{00a0}]+$', '', 'g'), '.TW', '') AS symbol, month, response_id, position,
        c0, c1, c2, c3, c4, c5, c6, c7, c8, CASE WHEN regexp_matches(regexp_replace(c0, '^[\s\x{3000}\x{00a0}]+|[\s\x{3000}\x{00a0}]+$', '', 'g'), '^[0-9]+/[0-9]+/[0-9]+$') AND (try_cast(regexp_extract(regexp_replace(c0, '^[\s\x{3000}\x{00a0}]+|[\s\x{3000}\x{00a0}]+$', '', 'g'), '^([0-9]+)/([0-9]+)/([0-9]+)$', 1) AS INTEGER) + 1911) BETWEEN 1 AND 9999 AND try_cast(regexp_extract(regexp_replace(c0, '^[\s\x{3000}\x{00a0}]+|[\s\x{3000}\x{00a0}]+$', '', 'g'), '^([0-9]+)/([0-9]+)/([0-9]+)$', 2) AS INTEGER) BETWEEN 1 AND 12 AND try_cast(regexp_extract(regexp_replace(c0, '^[\s\x{3000}\x{00a0}]+|[\s\x{3000}\x{00a0}]+$', '', 'g'), '^([0-9]+)/([0-9]+)/([0-9]+)$', 3) AS INTEGER) BETWEEN 1 AND 31 THEN try_cast(printf('%04d-%02d-%02d', (try_cast(regexp_extract(regexp_replace(c0, '^[\s\x{3000}\x{00a0}]+|[\s\x{3000}\x{00a0}]+$', '', 'g'), '^([0-9]+)/([0-9]+)/([0-9]+)$', 1) AS INTEGER) + 1911), try_cast(regexp_extract(regexp_replace(c0, '^[\s\x{3000}\x{00a0}]+|[\s\x{3000}\x{00a0}]+$', '', 'g'), '^([0-9]+)/([0-9]+)/([0-9]+)$', 2) AS INTEGER), try_cast(regexp_extract(regexp_replace(c0, '^[\s\x{3000}\x{00a0}]+|[\s\x{3000}\x{00a0}]+$', '', 'g'), '^([0-9]+)/([0-9]+)/([0-9]+)$', 3) AS INTEGER)) AS DATE) END AS trade_date,
        CASE WHEN regexp_replace(c1, '^[\s\x{3000}\x{00a0}]+|[\s\x{3000}\x{00a0}]+$', '', 'g') IN ('', '--', '---', '----', 'X0.00', '除權息', '除息', '除權', 'null', 'None') THEN NULL WHEN regexp_matches(regexp_replace(translate(regexp_replace(c1, '^[\s\x{3000}\x{00a0}]+|[\s\x{3000}\x{00a0}]+$', '', 'g'), '▼▽', '--'), '[, ▲△+]', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN regexp_replace(translate(regexp_replace(c1, '^[\s\x{3000}\x{00a0}]+|[\s\x{3000}\x{00a0}]+$', '', 'g'), '▼▽', '--'), '[, ▲△+]', '', 'g') END AS t_shares,
        CASE WHEN regexp_replace(c2, '^[\s\x{3000}\x{00a0}]+|[\s\x{3000}\x{00a0}]+$', '', 'g') IN ('', '--', '---', '----', 'X0.00', '除權息', '除息', '除權', 'null', 'None') THEN NULL WHEN regexp_matches(regexp_replace(translate(regexp_replace(c2, '^[\s\x{3000}\x{00a0}]+|[\s\x{3000}\x{00a0}]+$', '', 'g'), '▼▽', '--'), '[, ▲△+]', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN regexp_replace(translate(regexp_replace(c2, '^[\s\x{3000}\x{00a0}]+|[\s\x{3000}\x{00a0}]+$', '', 'g'), '▼▽', '--'), '[, ▲△+]', '', 'g') END AS t_turnover,
        CASE WHEN regexp_replace(c3, '^[\s\x{3000}\x{00a0}]+|[\s\x{3000}\x{00a0}]+$', '', 'g') IN ('', '--', '---', '----', 'X0.00', '除權息', '除息', '除權', 'null', 'None') THEN NULL WHEN regexp_matches(regexp_replace(translate(regexp_replace(c3, '^[\s\x{3000}\x{00a0}]+|[\s\x{3000}\x{00a0}]+$', '', 'g'), '▼▽', '--'), '[, ▲△+]', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN regexp_replace(translate(regexp_replace(c3, '^[\s\x{3000}\x{00a0}]+|[\s\x{3000}\x{00a0}]+$', '', 'g'), '▼▽', '--'), '[, ▲△+]', '', 'g') END AS t_open,
        CASE WHEN regexp_replace(c4, '^[\s\x{3000}\x{00a0}]+|[\s\x{3000}\x{00a0}]+$', '', 'g') IN ('', '--', '---', '----', 'X0.00', '除權息', '除息', '除權', 'null', 'None') THEN NULL WHEN regexp_matches(regexp_replace(translate(regexp_replace(c4, '^[\s\x{3000}\x{00a0}]+|[\s\x{3000}\x{00a0}]+$', '', 'g'), '▼▽', '--'), '[, ▲△+]', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN regexp_replace(translate(regexp_replace(c4, '^[\s\x{3000}\x{00a0}]+|[\s\x{3000}\x{00a0}]+$', '', 'g'), '▼▽', '--'), '[, ▲△+]', '', 'g') END AS t_high,
        CASE WHEN regexp_replace(c5, '^[\s\x{3000}\x{00a0}]+|[\s\x{3000}\x{00a0}]+$', '', 'g') IN ('', '--', '---', '----', 'X0.00', '除權息', '除息', '除權', 'null', 'None') THEN NULL WHEN regexp_matches(regexp_replace(translate(regexp_replace(c5, '^[\s\x{3000}\x{00a0}]+|[\s\x{3000}\x{00a0}]+$', '', 'g'), '▼▽', '--'), '[, ▲△+]', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN regexp_replace(translate(regexp_replace(c5, '^[\s\x{3000}\x{00a0}]+|[\s\x{3000}\x{00a0}]+$', '', 'g'), '▼▽', '--'), '[, ▲△+]', '', 'g') END AS t_low,
        CASE WHEN regexp_replace(c6, '^[\s\x{3000}\x{00a0}]+|[\s\x{3000}\x{00a0}]+$', '', 'g') IN ('', '--', '---', '----', 'X0.00', '除權息', '除息', '除權', 'null', 'None') THEN NULL WHEN regexp_matches(regexp_replace(translate(regexp_replace(c6, '^[\s\x{3000}\x{00a0}]+|[\s\x{3000}\x{00a0}]+$', '', 'g'), '▼▽', '--'), '[, ▲△+]', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN regexp_replace(translate(regexp_replace(c6, '^[\s\x{3000}\x{00a0}]+|[\s\x{3000}\x{00a0}]+$', '', 'g'), '▼▽', '--'), '[, ▲△+]', '', 'g') END AS t_close,
        CASE WHEN regexp_replace(c7, '^[\s\x{3000}\x{00a0}]+|[\s\x{3000}\x{00a0}]+$', '', 'g') IN ('', '--', '---', '----', 'X0.00', '除權息', '除息', '除權', 'null', 'None') THEN NULL WHEN regexp_matches(regexp_replace(translate(regexp_replace(c7, '^[\s\x{3000}\x{00a0}]+|[\s\x{3000}\x{00a0}]+$', '', 'g'), '▼▽', '--'), '[, ▲△+]', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN regexp_replace(translate(regexp_replace(c7, '^[\s\x{3000}\x{00a0}]+|[\s\x{3000}\x{00a0}]+$', '', 'g'), '▼▽', '--'), '[, ▲△+]', '', 'g') END AS t_change,
        CASE WHEN regexp_replace(c8, '^[\s\x{3000}\x{00a0}]+|[\s\x{3000}\x{00a0}]+$', '', 'g') IN ('', '--', '---', '----', 'X0.00', '除權息', '除息', '除權', 'null', 'None') THEN NULL WHEN regexp_matches(regexp_replace(translate(regexp_replace(c8, '^[\s\x{3000}\x{00a0}]+|[\s\x{3000}\x{00a0}]+$', '', 'g'), '▼▽', '--'), '[, ▲△+]', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN regexp_replace(translate(regexp_replace(c8, '^[\s\x{3000}\x{00a0}]+|[\s\x{3000}\x{00a0}]+$', '', 'g'), '▼▽', '--'), '[, ▲△+]', '', 'g') END AS t_trades
    FROM flat
),
typed AS (
    SELECT *, try_cast(trunc(try_cast(t_shares AS DECIMAL(38,18))) AS BIGINT) AS shares, try_cast(round_even(try_cast(t_turnover AS DECIMAL(38,18)), 2) AS DECIMAL(20,2)) AS turnover, try_cast(round_even(try_cast(t_open AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) AS open, try_cast(round_even(try_cast(t_high AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) AS high, try_cast(round_even(try_cast(t_low AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) AS low, try_cast(round_even(try_cast(t_close AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) AS close, try_cast(round_even(try_cast(t_change AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) AS change, try_cast(trunc(try_cast(t_trades AS DECIMAL(38,18))) AS BIGINT) AS trades FROM texts
),
parsed_rows AS (
    SELECT *,
        CASE WHEN trade_date IS NULL THEN 'bad_date' WHEN NOT ((t_shares IS NULL OR shares IS NOT NULL) AND (t_turnover IS NULL OR turnover IS NOT NULL) AND (t_open IS NULL OR open IS NOT NULL) AND (t_high IS NULL OR high IS NOT NULL) AND (t_low IS NULL OR low IS NOT NULL) AND (t_close IS NULL OR close IS NOT NULL) AND (t_change IS NULL OR change IS NOT NULL) AND (t_trades IS NULL OR trades IS NOT NULL)) THEN 'out_of_range' END AS reason,
        (coalesce(CAST(coalesce(abs(round_even(try_cast(t_open AS DECIMAL(38,18)), 2)), try_cast(abs(try_cast(t_open AS DOUBLE)) AS DECIMAL(38,2))) AS DOUBLE) >= 1e8, false) OR coalesce(CAST(coalesce(abs(round_even(try_cast(t_high AS DECIMAL(38,18)), 2)), try_cast(abs(try_cast(t_high AS DOUBLE)) AS DECIMAL(38,2))) AS DOUBLE) >= 1e8, false) OR coalesce(CAST(coalesce(abs(round_even(try_cast(t_low AS DECIMAL(38,18)), 2)), try_cast(abs(try_cast(t_low AS DOUBLE)) AS DECIMAL(38,2))) AS DOUBLE) >= 1e8, false) OR coalesce(CAST(coalesce(abs(round_even(try_cast(t_close AS DECIMAL(38,18)), 2)), try_cast(abs(try_cast(t_close AS DOUBLE)) AS DECIMAL(38,2))) AS DOUBLE) >= 1e8, false) OR coalesce(CAST(coalesce(abs(round_even(try_cast(t_change AS DECIMAL(38,18)), 2)), try_cast(abs(try_cast(t_change AS DOUBLE)) AS DECIMAL(38,2))) AS DOUBLE) >= 1e8, false)) OR coalesce(CAST(coalesce(abs(round_even(try_cast(t_turnover AS DECIMAL(38,18)), 2)), try_cast(abs(try_cast(t_turnover AS DOUBLE)) AS DECIMAL(38,2))) AS DOUBLE) >= 1e18, false) AS precision_error
    FROM typed
),
accepted AS (SELECT * FROM parsed_rows WHERE reason IS NULL),
dups AS (SELECT trade_date, symbol FROM parsed_rows WHERE trade_date IS NOT NULL GROUP BY ALL HAVING count(*) > 1),
flagged AS (
    SELECT p.*, d.symbol IS NOT NULL AS dup FROM parsed_rows p
    LEFT JOIN dups d ON p.trade_date = d.trade_date AND p.symbol = d.symbol
)
SELECT symbol_raw AS symbol, month, position, trade_date, 'bad_date' AS reason FROM flagged WHERE trade_date IS NULL
UNION ALL SELECT symbol_raw, month, position, trade_date, 'null_key' FROM flagged WHERE symbol = ''
UNION ALL SELECT symbol_raw, month, position, trade_date, 'symbol_length' FROM flagged WHERE length(symbol) > 10
UNION ALL SELECT symbol_raw, month, position, trade_date, 'precision' FROM flagged WHERE precision_error
UNION ALL SELECT symbol_raw, month, position, trade_date, 'duplicate_key' FROM flagged WHERE dup
