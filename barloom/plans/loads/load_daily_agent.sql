WITH batch AS ${new_flows}
SELECT * FROM daily_agent ANTI JOIN batch USING (code, date) UNION ALL SELECT * FROM batch
