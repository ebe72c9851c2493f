-- The stored bars that have a close, numbered per code.
SELECT *, row_number() OVER (PARTITION BY code ORDER BY date) AS bar_no
FROM daily_price
WHERE close IS NOT NULL
