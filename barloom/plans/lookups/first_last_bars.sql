SELECT 'first' AS edge, row_number() OVER (PARTITION BY code ORDER BY date)::INTEGER AS place, *
FROM daily_price QUALIFY place <= 25
UNION ALL
SELECT 'last', row_number() OVER (PARTITION BY code ORDER BY date DESC)::INTEGER AS place, *
FROM daily_price QUALIFY place <= 10
