-- Stored bars in storage types with trimmed symbols and canonical trend labels.
SELECT trade_date, regexp_replace(symbol, '^[\s\x{3000}\x{00a0}]+|[\s\x{3000}\x{00a0}]+$', '', 'g') AS symbol, shares, turnover, open, high, low, close, change, trades,
    CASE WHEN upper(regexp_replace(trend, '^[\s\x{3000}\x{00a0}]+|[\s\x{3000}\x{00a0}]+$', '', 'g')) IN ('UP', 'DOWN', 'SIDEWAYS') THEN upper(regexp_replace(trend, '^[\s\x{3000}\x{00a0}]+|[\s\x{3000}\x{00a0}]+$', '', 'g')) WHEN upper(regexp_replace(trend, '^[\s\x{3000}\x{00a0}]+|[\s\x{3000}\x{00a0}]+$', '', 'g')) = '上漲趨勢' THEN 'UP' WHEN upper(regexp_replace(trend, '^[\s\x{3000}\x{00a0}]+|[\s\x{3000}\x{00a0}]+$', '', 'g')) = '下跌趨勢' THEN 'DOWN' WHEN upper(regexp_replace(trend, '^[\s\x{3000}\x{00a0}]+|[\s\x{3000}\x{00a0}]+$', '', 'g')) = '盤整整理' THEN 'SIDEWAYS' END AS trend
FROM daily_bars
