SELECT code, name, buy_power, corr_inst, corr_foreign, leader
FROM ${flow_correlation_report} JOIN ${daily_buy_power} USING (code, date, market_cap)
WHERE leader <> '' AND market_cap > 100000000000 AND buy_power > 0.2
