-- The stored bars with four positive prices, numbered per code.
SELECT *, row_number() OVER (PARTITION BY code ORDER BY date) AS bar_no
FROM daily_price
WHERE open > 0 AND high > 0 AND low > 0 AND close > 0
