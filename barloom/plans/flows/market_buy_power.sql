SELECT code, name, major_net, market_cap, buy_power
FROM ${daily_buy_power} JOIN ${corrected_listings} USING (code, date)
WHERE date = DATE '2023-08-04' AND market IN ('KOSPI', 'KOSDAQ') AND buy_power > 0.1
