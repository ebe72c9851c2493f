-- The portal's latest complete delivery per code and date.
SELECT code, date, open, high, low, close, volume,
    (try_cast(chg::VARCHAR AS DECIMAL(20, 7)) * 100)::DECIMAL(20, 5) AS chg
FROM price_feed f
WHERE provider = 'portal'
    AND COLUMNS(['open', 'high', 'low', 'close', 'volume']) IS NOT NULL AND abs(f.chg) < 1e13
QUALIFY row_number() OVER (PARTITION BY code, date ORDER BY feed_id DESC) = 1
