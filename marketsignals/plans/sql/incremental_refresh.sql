-- Stored bars after every incremental run's re-fetch, latest run last, averages recomputed.
WITH resp AS (SELECT DISTINCT * FROM exchange_responses WHERE run_id IN (SELECT run_id FROM load_runs WHERE run_kind = 'incremental')),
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
ok_bodies AS (SELECT * FROM run_choice WHERE stat = 'OK'),
elements AS (
    SELECT symbol, month, response_id, run_id, position, json_extract(body, '$.data[' || position || ']') AS e
    FROM (SELECT *, unnest(range(CAST(data_rows AS BIGINT))) AS position FROM ok_bodies)
),
element_cells AS (
    SELECT *, CASE WHEN json_type(e) = 'ARRAY' THEN json_array_length(e) ELSE 0 END AS ncell FROM elements
),
flat AS (
    SELECT symbol, month, response_id, run_id, CAST(position AS INTEGER) AS position,
        json_extract_string(e, '$[0]') AS c0, json_extract_string(e, '$[1]') AS c1, json_extract_string(e, '$[2]') AS c2, json_extract_string(e, '$[3]') AS c3, json_extract_string(e, '$[4]') AS c4, json_extract_string(e, '$[5]') AS c5, json_extract_string(e, '$[6]') AS c6, json_extract_string(e, '$[7]') AS c7, json_extract_string(e, '$[8]') AS c8
    FROM element_cells WHERE ncell >= 9
),
texts AS (
    SELECT symbol AS symbol_raw, replace(regexp_replace(symbol, '^[\s\x{3000}\x{00a0}]+|[\s\x{3000}\x{00a0}]+$', '', 'g'), '.TW', '') AS symbol, month, response_id, run_id, position,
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
ranked AS (
    SELECT a.*, row_number() OVER (PARTITION BY a.trade_date, a.symbol
        ORDER BY r.started_at DESC, a.run_id DESC, a.month, a.position, a.response_id) AS k
    FROM accepted a JOIN load_runs r ON r.run_id = a.run_id
),
deduped AS (SELECT * FROM ranked WHERE k = 1),
merged AS (
    SELECT coalesce(l.trade_date, s.trade_date) AS trade_date, coalesce(l.symbol, s.symbol) AS symbol,
        CASE WHEN l.symbol IS NOT NULL THEN l.shares ELSE s.shares END AS shares, CASE WHEN l.symbol IS NOT NULL THEN l.turnover ELSE s.turnover END AS turnover, CASE WHEN l.symbol IS NOT NULL THEN l.open ELSE s.open END AS open, CASE WHEN l.symbol IS NOT NULL THEN l.high ELSE s.high END AS high, CASE WHEN l.symbol IS NOT NULL THEN l.low ELSE s.low END AS low, CASE WHEN l.symbol IS NOT NULL THEN l.close ELSE s.close END AS close, CASE WHEN l.symbol IS NOT NULL THEN l.change ELSE s.change END AS change, CASE WHEN l.symbol IS NOT NULL THEN l.trades ELSE s.trades END AS trades,
        s.trend
    FROM daily_bars s FULL OUTER JOIN deduped l ON s.trade_date = l.trade_date AND s.symbol = l.symbol
),
m_cents AS (SELECT *, CAST(round(close * 100) AS BIGINT) AS cents FROM merged),
m_sums AS (SELECT *, sum(cents) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS s5, count(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS c5,
        sum(cents) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS s10, count(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS c10,
        sum(cents) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS s20, count(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS c20,
        sum(cents) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) AS s60, count(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) AS c60,
        sum(cents) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 119 PRECEDING AND CURRENT ROW) AS s120, count(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 119 PRECEDING AND CURRENT ROW) AS c120,
        sum(cents) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 239 PRECEDING AND CURRENT ROW) AS s240, count(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 239 PRECEDING AND CURRENT ROW) AS c240 FROM m_cents),
final AS (SELECT trade_date, symbol, shares, turnover, open, high, low, close, change, trades, CASE WHEN c5 = 5 THEN CAST(CAST(sign(s5) * ((abs(s5) // 5) + CASE WHEN 2 * (abs(s5) % 5) > 5 OR (2 * (abs(s5) % 5) = 5 AND (abs(s5) // 5) % 2 = 1) THEN 1 ELSE 0 END) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) END AS ma5, CASE WHEN c10 = 10 THEN CAST(CAST(sign(s10) * ((abs(s10) // 10) + CASE WHEN 2 * (abs(s10) % 10) > 10 OR (2 * (abs(s10) % 10) = 10 AND (abs(s10) // 10) % 2 = 1) THEN 1 ELSE 0 END) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) END AS ma10, CASE WHEN c20 = 20 THEN CAST(CAST(sign(s20) * ((abs(s20) // 20) + CASE WHEN 2 * (abs(s20) % 20) > 20 OR (2 * (abs(s20) % 20) = 20 AND (abs(s20) // 20) % 2 = 1) THEN 1 ELSE 0 END) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) END AS ma20, CASE WHEN c60 = 60 THEN CAST(CAST(sign(s60) * ((abs(s60) // 60) + CASE WHEN 2 * (abs(s60) % 60) > 60 OR (2 * (abs(s60) % 60) = 60 AND (abs(s60) // 60) % 2 = 1) THEN 1 ELSE 0 END) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) END AS ma60, CASE WHEN c120 = 120 THEN CAST(CAST(sign(s120) * ((abs(s120) // 120) + CASE WHEN 2 * (abs(s120) % 120) > 120 OR (2 * (abs(s120) % 120) = 120 AND (abs(s120) // 120) % 2 = 1) THEN 1 ELSE 0 END) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) END AS ma120, CASE WHEN c240 = 240 THEN CAST(CAST(sign(s240) * ((abs(s240) // 240) + CASE WHEN 2 * (abs(s240) % 240) > 240 OR (2 * (abs(s240) % 240) = 240 AND (abs(s240) // 240) % 2 = 1) THEN 1 ELSE 0 END) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) END AS ma240, trend FROM m_sums)
SELECT trade_date, symbol, shares, turnover, open, high, low, close, change, trades, ma5, ma10, ma20, ma60, ma120, ma240, trend FROM final
