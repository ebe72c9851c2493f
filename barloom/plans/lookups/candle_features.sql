SELECT code, date, strftime(date, '%m.%d') AS day_label, open AS body_base, close - open AS body,
    low AS wick_low, high AS wick_high, volume, close / nullif(open, 0) - 1 AS intraday_return,
    CASE WHEN chg > 0 THEN 'up' ELSE 'down' END AS direction
FROM daily_price
