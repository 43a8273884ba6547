-- Computed trend label of every bar from the 20-row average (L = 5, D = 3).
WITH ma_frames AS (
    SELECT symbol, trade_date, close, CAST(round(close * 100) AS BIGINT) AS cents
    FROM daily_bars
),
ma_sums AS (
    SELECT *,
        sum(cents) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS s20,
        count(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS c20
    FROM ma_frames
),
with_ma AS (
    SELECT symbol, trade_date, close, CASE WHEN c20 = 20 THEN CAST(CAST(sign(s20) * ((abs(s20) // 20) + CASE WHEN 2 * (abs(s20) % 20) > 20 OR (2 * (abs(s20) % 20) = 20 AND (abs(s20) // 20) % 2 = 1) THEN 1 ELSE 0 END) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) END AS ma20
    FROM ma_sums
),
trended_dir AS (
    SELECT symbol, trade_date, ma20 AS ma_value,
        CASE WHEN ma20 > lag(ma20) OVER (PARTITION BY symbol ORDER BY trade_date) THEN 1
             WHEN ma20 < lag(ma20) OVER (PARTITION BY symbol ORDER BY trade_date) THEN -1
             WHEN ma20 = lag(ma20) OVER (PARTITION BY symbol ORDER BY trade_date) THEN 0 END AS dir
    FROM with_ma WHERE ma20 IS NOT NULL
),
trended_counts AS (
    SELECT symbol, trade_date, ma_value,
        CAST(sum(CASE WHEN dir = 1 THEN 1 ELSE 0 END) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS INTEGER) AS up_days,
        CAST(sum(CASE WHEN dir = -1 THEN 1 ELSE 0 END) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS INTEGER) AS down_days
    FROM trended_dir
),
trended AS (
    SELECT *, CASE WHEN up_days >= 3 THEN 'UP' WHEN down_days >= 3 THEN 'DOWN' ELSE 'SIDEWAYS' END AS trend
    FROM trended_counts
)
SELECT b.symbol, b.trade_date, t.ma_value, t.up_days, t.down_days, t.trend
FROM daily_bars b LEFT JOIN trended t ON b.symbol = t.symbol AND b.trade_date = t.trade_date
