-- Per-symbol summary of the latest five defined 20-row averages (D = 3).
WITH ma_frames AS (
    SELECT symbol, trade_date, close, trend, CAST(round(close * 100) AS BIGINT) AS cents
    FROM daily_bars
),
ma_sums AS (
    SELECT *,
        sum(cents) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS s20,
        count(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS c20
    FROM ma_frames
),
with_ma AS (
    SELECT symbol, trade_date, close, trend, CASE WHEN c20 = 20 THEN CAST(CAST(sign(s20) * ((abs(s20) // 20) + CASE WHEN 2 * (abs(s20) % 20) > 20 OR (2 * (abs(s20) % 20) = 20 AND (abs(s20) // 20) % 2 = 1) THEN 1 ELSE 0 END) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) END AS ma20
    FROM ma_sums
),
r AS (SELECT symbol, trade_date, ma20 AS v, CASE WHEN upper(regexp_replace(trend, '^[\s\x{3000}\x{00a0}]+|[\s\x{3000}\x{00a0}]+$', '', 'g')) IN ('UP', 'DOWN', 'SIDEWAYS') THEN upper(regexp_replace(trend, '^[\s\x{3000}\x{00a0}]+|[\s\x{3000}\x{00a0}]+$', '', 'g')) WHEN upper(regexp_replace(trend, '^[\s\x{3000}\x{00a0}]+|[\s\x{3000}\x{00a0}]+$', '', 'g')) = '上漲趨勢' THEN 'UP' WHEN upper(regexp_replace(trend, '^[\s\x{3000}\x{00a0}]+|[\s\x{3000}\x{00a0}]+$', '', 'g')) = '下跌趨勢' THEN 'DOWN' WHEN upper(regexp_replace(trend, '^[\s\x{3000}\x{00a0}]+|[\s\x{3000}\x{00a0}]+$', '', 'g')) = '盤整整理' THEN 'SIDEWAYS' END AS st,
        row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS rn
      FROM with_ma WHERE ma20 IS NOT NULL),
win AS (SELECT *, lag(v) OVER (PARTITION BY symbol ORDER BY trade_date) AS pv FROM r WHERE rn <= 5),
agg AS (
    SELECT symbol, max(trade_date) AS selected_date, min(trade_date) AS start_date, CAST(count(*) AS INTEGER) AS total_days,
        CAST(count(CASE WHEN v > pv THEN 1 END) AS INTEGER) AS up_days,
        CAST(count(CASE WHEN v < pv THEN 1 END) AS INTEGER) AS down_days,
        CAST(count(CASE WHEN v = pv THEN 1 END) AS INTEGER) AS no_change_days,
        arg_max(st, trade_date) AS newest_stored
    FROM win GROUP BY symbol
)
SELECT symbol, 'ma20' AS moving_average, selected_date, 5 AS lookback_period, 3 AS decision_days, start_date,
    total_days, up_days, down_days, no_change_days,
    coalesce(newest_stored, CASE WHEN up_days >= 3 THEN 'UP' WHEN down_days >= 3 THEN 'DOWN' ELSE 'SIDEWAYS' END) AS trend
FROM agg
