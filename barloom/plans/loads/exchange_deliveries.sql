-- The exchange's complete deliveries, each once.
SELECT DISTINCT feed_id, code, date, open, high, low, close, volume,
    try_cast(chg::VARCHAR AS DECIMAL(20, 5)) AS chg
FROM price_feed f
WHERE provider = 'exchange' AND COLUMNS(*) IS NOT NULL AND abs(f.chg) < 1e15
