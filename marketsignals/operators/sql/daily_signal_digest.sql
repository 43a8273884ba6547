-- Per signal day: buys, sells and distinct symbols of the full scan.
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
),
computed AS (
    SELECT w.symbol, w.trade_date, w.close, w.ma20, t.trend AS ctrend
    FROM with_ma w LEFT JOIN trended t ON w.symbol = t.symbol AND w.trade_date = t.trade_date
),
elig AS (
    SELECT symbol, trade_date, close, ma20, ctrend AS trend,
        CASE WHEN close > ma20 THEN 1 WHEN close < ma20 THEN -1 WHEN close = ma20 THEN 0 END AS side
    FROM computed WHERE ma20 IS NOT NULL AND ctrend IS NOT NULL
),
look AS (
    SELECT *, side AS s0, lag(trend) OVER w AS prev_trend,
        lag(side, 1) OVER w AS s1,
        lag(side, 2) OVER w AS s2,
        lag(side, 3) OVER w AS s3,
        lag(side, 4) OVER w AS s4,
        lag(side, 5) OVER w AS s5,
        lag(side, 6) OVER w AS s6,
        lag(side, 7) OVER w AS s7,
        lag(side, 8) OVER w AS s8,
        row_number() OVER w AS rn
    FROM elig
    WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
),
counted AS (
    SELECT *,
        (CASE WHEN s1 < 0 THEN 1 ELSE 0 END) + (CASE WHEN s2 < 0 THEN 1 ELSE 0 END) + (CASE WHEN s3 < 0 THEN 1 ELSE 0 END)
        + (CASE WHEN s4 < 0 THEN 1 ELSE 0 END) + (CASE WHEN s5 < 0 THEN 1 ELSE 0 END) + (CASE WHEN s6 < 0 THEN 1 ELSE 0 END)
        + (CASE WHEN s7 < 0 THEN 1 ELSE 0 END) + (CASE WHEN s8 < 0 THEN 1 ELSE 0 END) AS below8,
        (CASE WHEN s1 > 0 THEN 1 ELSE 0 END) + (CASE WHEN s2 > 0 THEN 1 ELSE 0 END) + (CASE WHEN s3 > 0 THEN 1 ELSE 0 END)
        + (CASE WHEN s4 > 0 THEN 1 ELSE 0 END) + (CASE WHEN s5 > 0 THEN 1 ELSE 0 END) + (CASE WHEN s6 > 0 THEN 1 ELSE 0 END)
        + (CASE WHEN s7 > 0 THEN 1 ELSE 0 END) + (CASE WHEN s8 > 0 THEN 1 ELSE 0 END) AS above8
    FROM look
),
scan AS (
    SELECT symbol, trade_date AS signal_date, 'Buy_Granville1' AS signal, 0 AS tolerance_days, close, ma20, trend FROM counted WHERE s0 > 0 AND below8 >= 6 AND ((prev_trend = 'DOWN' AND trend = 'SIDEWAYS') OR (prev_trend = 'SIDEWAYS' AND trend = 'UP'))
    UNION ALL SELECT symbol, trade_date, 'Sell_Granville5', 0, close, ma20, trend FROM counted WHERE s0 < 0 AND above8 >= 6 AND ((prev_trend = 'UP' AND trend = 'SIDEWAYS') OR (prev_trend = 'SIDEWAYS' AND trend = 'DOWN'))
    UNION ALL SELECT symbol, trade_date, 'Buy_Granville2', 1, close, ma20, trend FROM counted WHERE trend = 'UP' AND s0 > 0 AND s1 > 0 AND s2 < 0 AND s3 > 0
    UNION ALL SELECT symbol, trade_date, 'Sell_Granville6', 1, close, ma20, trend FROM counted WHERE trend = 'DOWN' AND s0 < 0 AND s1 < 0 AND s2 > 0 AND s3 < 0
    UNION ALL SELECT symbol, trade_date, 'Buy_Granville2', 2, close, ma20, trend FROM counted WHERE trend = 'UP' AND s0 > 0 AND s1 > 0 AND s2 < 0 AND s3 < 0 AND s4 > 0
    UNION ALL SELECT symbol, trade_date, 'Sell_Granville6', 2, close, ma20, trend FROM counted WHERE trend = 'DOWN' AND s0 < 0 AND s1 < 0 AND s2 > 0 AND s3 > 0 AND s4 < 0
    UNION ALL SELECT symbol, trade_date, 'Buy_Granville2', 3, close, ma20, trend FROM counted WHERE trend = 'UP' AND s0 > 0 AND s1 > 0 AND s2 < 0 AND s3 < 0 AND s4 < 0 AND s5 > 0
    UNION ALL SELECT symbol, trade_date, 'Sell_Granville6', 3, close, ma20, trend FROM counted WHERE trend = 'DOWN' AND s0 < 0 AND s1 < 0 AND s2 > 0 AND s3 > 0 AND s4 > 0 AND s5 < 0
    UNION ALL SELECT symbol, trade_date, 'Buy_Granville2', 4, close, ma20, trend FROM counted WHERE trend = 'UP' AND s0 > 0 AND s1 > 0 AND s2 < 0 AND s3 < 0 AND s4 < 0 AND s5 < 0 AND s6 > 0
    UNION ALL SELECT symbol, trade_date, 'Sell_Granville6', 4, close, ma20, trend FROM counted WHERE trend = 'DOWN' AND s0 < 0 AND s1 < 0 AND s2 > 0 AND s3 > 0 AND s4 > 0 AND s5 > 0 AND s6 < 0
    UNION ALL SELECT symbol, trade_date, 'Buy_Granville2', 5, close, ma20, trend FROM counted WHERE trend = 'UP' AND s0 > 0 AND s1 > 0 AND s2 < 0 AND s3 < 0 AND s4 < 0 AND s5 < 0 AND s6 < 0 AND s7 > 0
    UNION ALL SELECT symbol, trade_date, 'Sell_Granville6', 5, close, ma20, trend FROM counted WHERE trend = 'DOWN' AND s0 < 0 AND s1 < 0 AND s2 > 0 AND s3 > 0 AND s4 > 0 AND s5 > 0 AND s6 > 0 AND s7 < 0
)
SELECT signal_date, count(CASE WHEN signal LIKE 'Buy%' THEN 1 END) AS buys,
    count(CASE WHEN signal LIKE 'Sell%' THEN 1 END) AS sells, count(DISTINCT symbol) AS symbols
FROM scan GROUP BY signal_date
