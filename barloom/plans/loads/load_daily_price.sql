WITH batch AS ${new_exchange_bars}
SELECT * FROM daily_price ANTI JOIN batch USING (code, date) UNION ALL SELECT * FROM batch
