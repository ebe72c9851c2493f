-- The rows that the flow load of 2023-08-30 writes.
SELECT * EXCLUDE (fetch_id) FROM ${latest_fetches}
WHERE date = DATE '2023-08-30' AND COLUMNS(*) IS NOT NULL
    AND code IN (SELECT code FROM ${ticker_universe})
