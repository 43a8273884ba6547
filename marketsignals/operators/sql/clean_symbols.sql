-- Distinct raw listing codes with their symbol.
SELECT code, replace(regexp_replace(code, '^[\s\x{3000}\x{00a0}]+|[\s\x{3000}\x{00a0}]+$', '', 'g'), '.TW', '') AS symbol FROM (SELECT DISTINCT code FROM listing_feed)
