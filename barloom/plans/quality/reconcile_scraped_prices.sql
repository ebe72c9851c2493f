WITH scraped AS ${scrape_quote_history}, compared AS (
    SELECT code, date,
        CASE
            WHEN p.code IS NULL THEN 'only_scraped'
            WHEN s.code IS NULL THEN 'only_stored'
            WHEN s.open = p.open AND s.high = p.high AND s.low = p.low AND s.close = p.close
                AND s.volume = p.volume THEN 'same'
            ELSE 'different'
        END AS kind
    FROM scraped s FULL JOIN daily_price p USING (code, date)
)
SELECT code, count(*) FILTER (kind = 'same') AS same,
    count(*) FILTER (kind = 'different') AS different,
    count(*) FILTER (kind = 'only_scraped') AS only_scraped,
    count(*) FILTER (kind = 'only_stored') AS only_stored,
    min(date) FILTER (kind = 'different') AS first_different
FROM compared
WHERE code IN (SELECT code FROM scraped)
GROUP BY code
