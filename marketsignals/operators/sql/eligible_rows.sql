-- Bars the signal rules may see (defined 20-row average), numbered per symbol.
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
stored AS (SELECT symbol, trade_date, close, ma20, CASE WHEN upper(regexp_replace(trend, '^[\s\x{3000}\x{00a0}]+|[\s\x{3000}\x{00a0}]+$', '', 'g')) IN ('UP', 'DOWN', 'SIDEWAYS') THEN upper(regexp_replace(trend, '^[\s\x{3000}\x{00a0}]+|[\s\x{3000}\x{00a0}]+$', '', 'g')) WHEN upper(regexp_replace(trend, '^[\s\x{3000}\x{00a0}]+|[\s\x{3000}\x{00a0}]+$', '', 'g')) = '上漲趨勢' THEN 'UP' WHEN upper(regexp_replace(trend, '^[\s\x{3000}\x{00a0}]+|[\s\x{3000}\x{00a0}]+$', '', 'g')) = '下跌趨勢' THEN 'DOWN' WHEN upper(regexp_replace(trend, '^[\s\x{3000}\x{00a0}]+|[\s\x{3000}\x{00a0}]+$', '', 'g')) = '盤整整理' THEN 'SIDEWAYS' END AS ntrend FROM with_ma),
elig AS (
    SELECT symbol, trade_date, close, ma20, ntrend AS trend,
        CASE WHEN close > ma20 THEN 1 WHEN close < ma20 THEN -1 WHEN close = ma20 THEN 0 END AS side
    FROM stored WHERE ma20 IS NOT NULL
)
SELECT symbol, trade_date, close, ma20, trend,
    CAST(row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS INTEGER) AS seq
FROM elig
