WITH offers AS (
    SELECT 1 AS place, 'exchange' AS source, * FROM ${exchange_bars}
    UNION ALL BY NAME SELECT 2 AS place, 'portal' AS source, * FROM ${portal_bars}
    UNION ALL BY NAME SELECT 3 AS place, 'file' AS source, * FROM ${storable_file_bars}
    UNION ALL BY NAME SELECT 4 AS place, 'page' AS source, * FROM ${scrape_quote_history}
), wanted AS (
    SELECT code, date
    FROM ${price_gaps} JOIN (SELECT DISTINCT date FROM daily_price) ON date BETWEEN gap_start AND gap_end
)
SELECT code, date, source, open, high, low, close, volume, chg
FROM wanted LEFT JOIN offers USING (code, date)
QUALIFY row_number() OVER (PARTITION BY code, date ORDER BY place) = 1
