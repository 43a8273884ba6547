-- Dated (name, market) spans per symbol from the listing feed.
WITH msgs AS (
    SELECT replace(regexp_replace(code, '^[\s\x{3000}\x{00a0}]+|[\s\x{3000}\x{00a0}]+$', '', 'g'), '.TW', '') AS symbol, received_at, nullif(regexp_replace(name, '^[\s\x{3000}\x{00a0}]+|[\s\x{3000}\x{00a0}]+$', '', 'g'), '') AS name, market
    FROM (SELECT DISTINCT * FROM listing_feed)
),
msgs2 AS (SELECT * FROM msgs WHERE symbol <> ''),
ordered AS (
    SELECT *, lag(name) OVER w AS pn, lag(market) OVER w AS pm, row_number() OVER w AS rn
    FROM msgs2 WINDOW w AS (PARTITION BY symbol ORDER BY received_at, name NULLS FIRST, market NULLS FIRST)
),
starts AS (SELECT * FROM ordered WHERE rn = 1 OR name IS DISTINCT FROM pn OR market IS DISTINCT FROM pm),
history AS (
    SELECT symbol, received_at AS valid_from,
        lead(received_at) OVER (PARTITION BY symbol ORDER BY received_at, name NULLS FIRST, market NULLS FIRST) AS valid_to,
        name, market
    FROM starts
)
SELECT symbol, valid_from, valid_to, name, market, valid_to IS NULL AS is_current FROM history
