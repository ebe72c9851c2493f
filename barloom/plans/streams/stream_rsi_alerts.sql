SELECT *, CASE WHEN rsi < 30 THEN 'oversold' WHEN rsi > 70 THEN 'overbought' END AS zone
FROM ${rsi_zero_seeded}
QUALIFY zone IS NOT NULL AND zone IS DISTINCT FROM lag(zone) OVER (PARTITION BY code ORDER BY date)
