SELECT coalesce(market, 'unknown') AS market, date_trunc('month', date)::DATE AS month,
    count(*) AS bars, avg(success::INTEGER) AS base_rate, count(*) FILTER (signal) AS signals,
    count(*) FILTER (signal AND success) AS successes, successes / nullif(signals, 0) AS hit_rate
FROM ${judged_bars} LEFT JOIN company_info USING (code)
WHERE bar_no >= 244 AND horizon_complete
GROUP BY 1, 2
