-- Six simple moving averages of close per stored bar, rounded half-even.
WITH ma_frames AS (
    SELECT symbol, trade_date, close, CAST(round(close * 100) AS BIGINT) AS cents
    FROM daily_bars
),
ma_sums AS (
    SELECT *,
        sum(cents) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS s5,
        count(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS c5,
        sum(cents) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS s10,
        count(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS c10,
        sum(cents) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS s20,
        count(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS c20,
        sum(cents) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) AS s60,
        count(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) AS c60,
        sum(cents) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 119 PRECEDING AND CURRENT ROW) AS s120,
        count(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 119 PRECEDING AND CURRENT ROW) AS c120,
        sum(cents) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 239 PRECEDING AND CURRENT ROW) AS s240,
        count(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 239 PRECEDING AND CURRENT ROW) AS c240
    FROM ma_frames
),
with_ma AS (
    SELECT symbol, trade_date, close, CASE WHEN c5 = 5 THEN CAST(CAST(sign(s5) * ((abs(s5) // 5) + CASE WHEN 2 * (abs(s5) % 5) > 5 OR (2 * (abs(s5) % 5) = 5 AND (abs(s5) // 5) % 2 = 1) THEN 1 ELSE 0 END) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) END AS ma5, CASE WHEN c10 = 10 THEN CAST(CAST(sign(s10) * ((abs(s10) // 10) + CASE WHEN 2 * (abs(s10) % 10) > 10 OR (2 * (abs(s10) % 10) = 10 AND (abs(s10) // 10) % 2 = 1) THEN 1 ELSE 0 END) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) END AS ma10, CASE WHEN c20 = 20 THEN CAST(CAST(sign(s20) * ((abs(s20) // 20) + CASE WHEN 2 * (abs(s20) % 20) > 20 OR (2 * (abs(s20) % 20) = 20 AND (abs(s20) // 20) % 2 = 1) THEN 1 ELSE 0 END) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) END AS ma20, CASE WHEN c60 = 60 THEN CAST(CAST(sign(s60) * ((abs(s60) // 60) + CASE WHEN 2 * (abs(s60) % 60) > 60 OR (2 * (abs(s60) % 60) = 60 AND (abs(s60) // 60) % 2 = 1) THEN 1 ELSE 0 END) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) END AS ma60, CASE WHEN c120 = 120 THEN CAST(CAST(sign(s120) * ((abs(s120) // 120) + CASE WHEN 2 * (abs(s120) % 120) > 120 OR (2 * (abs(s120) % 120) = 120 AND (abs(s120) // 120) % 2 = 1) THEN 1 ELSE 0 END) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) END AS ma120, CASE WHEN c240 = 240 THEN CAST(CAST(sign(s240) * ((abs(s240) // 240) + CASE WHEN 2 * (abs(s240) % 240) > 240 OR (2 * (abs(s240) % 240) = 240 AND (abs(s240) // 240) % 2 = 1) THEN 1 ELSE 0 END) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) END AS ma240
    FROM ma_sums
)
SELECT symbol, trade_date, close, ma5, ma10, ma20, ma60, ma120, ma240 FROM with_ma
