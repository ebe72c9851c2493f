SELECT code, name, date, close, ts + sm + yk AS inst_net, fr AS foreign_net
FROM daily_price JOIN daily_agent USING (code, date) JOIN company_info USING (code)
WHERE date > DATE '2023-04-10' AND date <= DATE '2023-08-10'
