-- Newest traded bar per symbol, its last date and the rows after the traded one.
WITH traded AS (
    SELECT symbol, max(trade_date) AS d FROM daily_bars WHERE close IS NOT NULL GROUP BY symbol
)
SELECT b.symbol, b.trade_date, b.close, b.shares,
    (SELECT max(x.trade_date) FROM daily_bars x WHERE x.symbol = b.symbol) AS last_date,
    CAST((SELECT count(*) FROM daily_bars x WHERE x.symbol = b.symbol AND x.trade_date > b.trade_date) AS INTEGER) AS rows_after
FROM daily_bars b JOIN traded t ON b.symbol = t.symbol AND b.trade_date = t.d
