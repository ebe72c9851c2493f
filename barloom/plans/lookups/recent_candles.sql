SELECT code, date, open, high, low, close, volume,
    CASE WHEN row_number() OVER w >= 20 THEN avg(close) OVER (w ROWS 19 PRECEDING) END AS ma20,
    CASE WHEN row_number() OVER w >= 60 THEN avg(close) OVER (w ROWS 59 PRECEDING) END AS ma60
FROM ${traded_bars}
WHERE date <= DATE '2023-08-15'
WINDOW w AS (PARTITION BY code ORDER BY date)
QUALIFY row_number() OVER (PARTITION BY code ORDER BY date DESC) <= 30
    AND max(date) OVER (PARTITION BY code)
        = (SELECT max(date) FROM daily_price WHERE date <= DATE '2023-08-15')
