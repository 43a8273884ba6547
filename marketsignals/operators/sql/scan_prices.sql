-- Every stored bar (no symbol restriction).
SELECT trade_date, symbol, shares, turnover, open, high, low, close, change, trades, trend FROM daily_bars
