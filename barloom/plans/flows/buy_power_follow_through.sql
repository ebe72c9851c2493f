WITH ahead AS (
    SELECT code, date, close, count(*) OVER w = 20 AS horizon_complete,
        CASE WHEN horizon_complete THEN max(high) OVER w END AS forward_high
    FROM daily_price
    WINDOW w AS (PARTITION BY code ORDER BY date ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
)
SELECT code, date, leader, (ts + sm + yk + fr) / market_cap * 100 AS buy_power, close, forward_high,
    horizon_complete, CASE WHEN close * 1.033 < forward_high THEN 'Success' ELSE 'Fail' END AS status
FROM ${flow_leader_history}
JOIN (SELECT DISTINCT * FROM market_caps) USING (code, date)
JOIN daily_agent USING (code, date)
JOIN ahead USING (code, date)
WHERE leader <> '' AND market_cap > 100000000000 AND buy_power > 0.2
