WITH starts AS (
    SELECT code, date, close
    FROM daily_price
    WHERE date <= DATE '2022-12-31'
    QUALIFY date = max(date) OVER (PARTITION BY code)
)
SELECT code, s.date AS start_date, s.close AS start_close, e.date AS end_date, e.close AS end_close,
    CASE WHEN s.close > 0 AND e.close > 0 THEN 100 * (e.close / s.close - 1) END AS return_pct
FROM ${closes_as_of} e
LEFT JOIN starts s USING (code)
