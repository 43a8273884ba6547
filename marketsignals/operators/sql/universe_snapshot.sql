-- The universe stamped for 2026-03-31 from the listing feed.
WITH snap_msgs AS (
    SELECT replace(regexp_replace(code, '^[\s\x{3000}\x{00a0}]+|[\s\x{3000}\x{00a0}]+$', '', 'g'), '.TW', '') AS symbol, nullif(regexp_replace(name, '^[\s\x{3000}\x{00a0}]+|[\s\x{3000}\x{00a0}]+$', '', 'g'), '') AS name, received_at
    FROM listing_feed WHERE received_at < TIMESTAMPTZ '2026-04-01 00:00:00+00'
),
snap AS (
    SELECT DATE '2026-03-31' AS snapshot_date, symbol, name, 'exchange_list' AS source FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY received_at DESC, name DESC NULLS LAST) AS rn
        FROM snap_msgs WHERE symbol <> ''
    ) WHERE rn = 1
)
SELECT * FROM snap
