-- Stored bars numbered per symbol in date order.
SELECT symbol, trade_date, CAST(row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS INTEGER) AS seq, close FROM daily_bars
