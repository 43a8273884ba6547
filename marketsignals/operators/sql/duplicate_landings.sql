-- Response ids landed on more than one row.
SELECT response_id, CAST(count(*) AS INTEGER) AS copies FROM exchange_responses GROUP BY response_id HAVING count(*) > 1
