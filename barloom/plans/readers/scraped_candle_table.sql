WITH kept AS (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY date DESC) AS age
    FROM ${scrape_quote_history}
    QUALIFY age <= 250
)
SELECT code, date, (row_number() OVER w)::INTEGER AS bar_no, open, high, low, close, volume,
    CASE WHEN bar_no >= 20 THEN avg(close) OVER (w ROWS 19 PRECEDING) END AS ma20,
    CASE WHEN bar_no >= 60 THEN avg(close) OVER (w ROWS 59 PRECEDING) END AS ma60,
    age <= 30 AS recent
FROM kept
WINDOW w AS (PARTITION BY code ORDER BY date)
