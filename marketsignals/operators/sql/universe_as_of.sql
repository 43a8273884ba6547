-- The universe in effect on 2025-01-15.
WITH c AS (SELECT snapshot_date, regexp_replace(symbol, '^[\s\x{3000}\x{00a0}]+|[\s\x{3000}\x{00a0}]+$', '', 'g') AS symbol, nullif(regexp_replace(name, '^[\s\x{3000}\x{00a0}]+|[\s\x{3000}\x{00a0}]+$', '', 'g'), '') AS name, source FROM constituents),
best AS (
    SELECT snapshot_date, symbol, name, source FROM (
        SELECT *, row_number() OVER (PARTITION BY snapshot_date, symbol ORDER BY name DESC NULLS LAST, source DESC NULLS LAST) AS rn FROM c
    ) WHERE rn = 1
),
latest AS (SELECT max(snapshot_date) AS d FROM best WHERE snapshot_date <= DATE '2025-01-15')
SELECT symbol, name, source, snapshot_date FROM best JOIN latest ON snapshot_date = d
