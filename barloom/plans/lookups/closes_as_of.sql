SELECT code, date, close, (DATE '2023-08-15' - date)::INTEGER AS age_days
FROM daily_price
WHERE date <= DATE '2023-08-15'
QUALIFY date = max(date) OVER (PARTITION BY code)
