-- What the robust lines are fitted to: each ticker's change (y) and the home index's (x).
WITH changes AS (
    SELECT date, (close / lag(close) OVER (ORDER BY date) - 1) * 100 AS x
    FROM (SELECT DISTINCT * FROM index_price)
    WHERE code = '^HOME' AND close > 0 AND isfinite(close)
)
SELECT code, x, chg::DOUBLE AS y
FROM daily_price JOIN changes USING (date)
WHERE x IS NOT NULL AND chg IS NOT NULL
