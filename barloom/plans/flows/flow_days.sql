-- The code-days that have a stored bar and complete major-investor flows.
SELECT code, date, close, chg, ts + sm + yk AS inst_net, fr AS foreign_net
FROM daily_price JOIN daily_agent USING (code, date)
WHERE ts + sm + yk + fr IS NOT NULL
