SELECT date, count(p.code) AS bars, count(a.code) AS flows,
    count(*) FILTER (a.code IS NULL) AS bars_without_flows,
    count(*) FILTER (p.code IS NULL) AS flows_without_bars
FROM daily_price p FULL JOIN daily_agent a USING (code, date)
GROUP BY date
