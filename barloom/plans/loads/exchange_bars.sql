-- The exchange's latest complete delivery per code and date.
SELECT * EXCLUDE (feed_id) FROM ${exchange_deliveries}
QUALIFY row_number() OVER (PARTITION BY code, date ORDER BY feed_id DESC) = 1
