-- Symbols added, removed and renamed between consecutive snapshots.
WITH c AS (SELECT snapshot_date, regexp_replace(symbol, '^[\s\x{3000}\x{00a0}]+|[\s\x{3000}\x{00a0}]+$', '', 'g') AS symbol, nullif(regexp_replace(name, '^[\s\x{3000}\x{00a0}]+|[\s\x{3000}\x{00a0}]+$', '', 'g'), '') AS name, source FROM constituents),
best AS (
    SELECT snapshot_date, symbol, name, source FROM (
        SELECT *, row_number() OVER (PARTITION BY snapshot_date, symbol ORDER BY name DESC NULLS LAST, source DESC NULLS LAST) AS rn FROM c
    ) WHERE rn = 1
),
dates AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev FROM (SELECT DISTINCT snapshot_date FROM best)),
pairs AS (SELECT * FROM dates WHERE prev IS NOT NULL),
later AS (SELECT p.snapshot_date, b.symbol, b.name FROM pairs p JOIN best b ON b.snapshot_date = p.snapshot_date),
earlier AS (SELECT p.snapshot_date, b.symbol, b.name FROM pairs p JOIN best b ON b.snapshot_date = p.prev)
SELECT coalesce(l.snapshot_date, e.snapshot_date) AS snapshot_date, coalesce(l.symbol, e.symbol) AS symbol,
    CASE WHEN e.symbol IS NULL THEN 'added' WHEN l.symbol IS NULL THEN 'removed' ELSE 'renamed' END AS change,
    e.name AS old_name, l.name AS new_name
FROM later l FULL OUTER JOIN earlier e ON l.snapshot_date = e.snapshot_date AND l.symbol = e.symbol
WHERE e.symbol IS NULL OR l.symbol IS NULL OR l.name IS DISTINCT FROM e.name
