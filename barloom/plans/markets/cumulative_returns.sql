WITH returns AS (
    SELECT code, date, close, lag(close) OVER (PARTITION BY code ORDER BY date) AS previous_close,
        if(previous_close IS NULL, 0, (close / nullif(previous_close, 0) - 1) * 100) AS daily_return
    FROM (SELECT DISTINCT * FROM world_price)
    WHERE date BETWEEN DATE '2021-04-01' AND DATE '2021-10-31' AND isfinite(close)
)
SELECT *, CASE WHEN daily_return IS NOT NULL
    THEN sum(daily_return) OVER (PARTITION BY code ORDER BY date)
END AS cumulative_return
FROM returns
