-- The daily changes over four months, zero where missing, of the tickers that can be correlated.
WITH recent AS (
    SELECT * FROM daily_price WHERE date > DATE '2023-04-10' AND date <= DATE '2023-08-10'
), grid AS (
    SELECT code, unnest((SELECT list(DISTINCT date) FROM recent)) AS date
    FROM (SELECT code FROM recent GROUP BY code HAVING count(chg) >= 40)
)
SELECT code, date, coalesce(chg, 0)::DOUBLE AS value
FROM grid LEFT JOIN recent USING (code, date)
QUALIFY min(value) OVER (PARTITION BY code) < max(value) OVER (PARTITION BY code)
