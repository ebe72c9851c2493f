WITH universe AS ${ticker_universe}, checked AS (
    SELECT DISTINCT feed_id, code, date,
        CASE
            WHEN code IS NULL OR date IS NULL THEN 'missing_key'
            WHEN code NOT IN (SELECT code FROM universe) THEN 'not_listed'
            WHEN list_count([open, high, low, close, volume, traded_value]) < 6 OR chg IS NULL
                THEN 'missing_value'
            WHEN NOT abs(chg) < 1e15 THEN 'bad_change'
        END AS reason
    FROM price_feed
    WHERE provider = 'exchange'
)
SELECT * FROM checked WHERE reason IS NOT NULL
UNION ALL
SELECT NULL, code, DATE '2023-08-30', 'no_bar'
FROM universe
WHERE code NOT IN (SELECT code FROM checked WHERE reason IS NULL AND date = DATE '2023-08-30')
