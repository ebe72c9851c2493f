WITH days AS (
    SELECT code, name, date, close, ts + sm + yk AS inst_net, fr AS foreign_net
    FROM ${load_daily_price}
    JOIN ${load_daily_agent} USING (code, date)
    JOIN ${load_company_info} USING (code)
    WHERE date > DATE '2023-04-30' AND date <= DATE '2023-08-30'
), report AS (
    SELECT *, ${leader} AS leader
    FROM ${panel_of_days} JOIN (SELECT DISTINCT * FROM market_caps) USING (code, date)
    WHERE date = DATE '2023-08-30' AND COLUMNS(*) IS NOT NULL
)
SELECT code, name, close, corr_inst, corr_foreign, leader, market_cap, buy_power,
    coalesce(leader <> '' AND market_cap > 100000000000 AND buy_power > 0.2, false) AS selected
FROM report LEFT JOIN ${daily_buy_power} USING (code, date, market_cap)
