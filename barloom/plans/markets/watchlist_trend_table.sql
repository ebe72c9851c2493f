WITH trends AS (
    SELECT code, date, close,
        CASE WHEN row_number() OVER w >= 20 THEN avg(close) OVER (w ROWS 19 PRECEDING) END AS ma20,
        CASE WHEN row_number() OVER w >= 60 THEN avg(close) OVER (w ROWS 59 PRECEDING) END AS ma60,
        CASE WHEN row_number() OVER w >= 120 THEN avg(close) OVER (w ROWS 119 PRECEDING) END AS ma120
    FROM daily_price
    WHERE close IS NOT NULL AND date BETWEEN DATE '2022-01-20' AND DATE '2023-02-03'
    WINDOW w AS (PARTITION BY code ORDER BY date)
)
SELECT list_id, code, name, date, close, ma20, ma60, ma120,
    close / nullif(ma60, 0) * 100 AS disparity60, close / nullif(ma120, 0) * 100 AS disparity120
FROM (SELECT DISTINCT * FROM watchlists) JOIN ${latest_listing} USING (code) JOIN trends USING (code)
