SELECT rule_id, coalesce(market, 'unknown') AS market, count(DISTINCT code) AS codes,
    count(*) AS trades, avg((return_pct > 0)::INTEGER) * 100 AS win_rate_pct,
    avg(return_pct) AS mean_return_pct, median(return_pct) AS median_return_pct,
    min(return_pct) AS worst_return_pct
FROM ${closed_trades} LEFT JOIN company_info USING (code)
GROUP BY 1, 2
