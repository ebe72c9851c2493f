SELECT feed_id, code, date,
    CASE
        WHEN stored.code IS NOT NULL THEN 'already_stored'
        WHEN feed_id = min(feed_id) OVER (PARTITION BY code, date) THEN 'inserted'
        ELSE 'duplicate_in_batch'
    END AS outcome
FROM ${exchange_deliveries} LEFT JOIN daily_price stored USING (code, date)
