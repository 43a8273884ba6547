-- Last five bars with a defined 20-row average per symbol, oldest ranked 1.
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
r AS (SELECT symbol, trade_date, ma20, row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS rn
      FROM with_ma WHERE ma20 IS NOT NULL)
SELECT symbol, trade_date, ma20 AS ma_value,
    CAST(row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS INTEGER) AS rank
FROM r WHERE rn <= 5
