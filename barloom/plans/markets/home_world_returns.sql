WITH bars AS (
    SELECT * FROM (
        SELECT 'home' AS source, code, date, close::DOUBLE AS close FROM daily_price
        UNION SELECT 'world', code, date, close FROM world_price
    )
    WHERE date >= DATE '2022-01-01' AND isfinite(close)
), returns AS (
    SELECT *, lag(close) OVER (PARTITION BY source, code ORDER BY date) AS previous_close,
        if(previous_close IS NULL, 0, (close / nullif(previous_close, 0) - 1) * 100) AS daily_return
    FROM bars
), spans AS (
    SELECT source, code, min(date) AS first_date, max(date) AS last_date FROM bars GROUP BY ALL
), days AS (
    SELECT * FROM spans JOIN (SELECT DISTINCT date FROM bars) ON date BETWEEN first_date AND last_date
)
SELECT source, code, date, close, daily_return,
    CASE WHEN close IS NULL OR daily_return IS NOT NULL
        THEN sum(daily_return) OVER (PARTITION BY source, code ORDER BY date)
    END AS cumulative_return
FROM days LEFT JOIN returns USING (source, code, date)
