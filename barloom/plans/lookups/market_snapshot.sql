SELECT p.*, c.name, c.market, m.market_cap
FROM daily_price p
LEFT JOIN company_info c ON c.code = p.code
LEFT JOIN (SELECT DISTINCT * FROM market_caps) m ON m.code = p.code AND m.date = p.date
WHERE p.date = DATE '2023-08-08'
