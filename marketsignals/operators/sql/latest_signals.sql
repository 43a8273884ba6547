-- The ten most recent rule 1/5 signals per symbol.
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
    FROM stored WHERE ma20 IS NOT NULL AND ntrend IS NOT NULL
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
sig AS (
    SELECT symbol, trade_date AS signal_date, close, ma20, prev_trend AS previous_trend, trend AS current_trend,
        CASE WHEN s0 > 0 AND below8 >= 6 AND ((prev_trend = 'DOWN' AND trend = 'SIDEWAYS') OR (prev_trend = 'SIDEWAYS' AND trend = 'UP')) THEN 'Buy_Granville1' ELSE 'Sell_Granville5' END AS buy_or_sell
    FROM counted WHERE (s0 > 0 AND below8 >= 6 AND ((prev_trend = 'DOWN' AND trend = 'SIDEWAYS') OR (prev_trend = 'SIDEWAYS' AND trend = 'UP'))) OR (s0 < 0 AND above8 >= 6 AND ((prev_trend = 'UP' AND trend = 'SIDEWAYS') OR (prev_trend = 'SIDEWAYS' AND trend = 'DOWN')))
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY signal_date DESC) AS rank FROM sig)
SELECT symbol, signal_date, CAST(rank AS INTEGER) AS rank, close, ma20, buy_or_sell FROM ranked WHERE rank <= 10
