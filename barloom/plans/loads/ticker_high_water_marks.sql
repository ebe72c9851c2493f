WITH prices AS ${load_daily_price}
SELECT code, date AS last_date, close AS last_close,
    dense_rank() OVER (ORDER BY date DESC) - 1 AS days_behind
FROM prices
QUALIFY date = max(date) OVER (PARTITION BY code)
