WITH arrivals AS (
    SELECT *, max(date) OVER (
        PARTITION BY code ORDER BY feed_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS reached
    FROM (SELECT DISTINCT feed_id, code, date FROM price_feed WHERE provider = 'exchange')
    WHERE code IS NOT NULL AND date IS NOT NULL
)
SELECT code, count(*) FILTER (reached IS NULL OR date > reached) AS fresh_rows,
    count(*) FILTER (date = reached) AS resent_rows, count(*) FILTER (date < reached) AS late_rows,
    max(date) AS last_date, min(date) FILTER (date < reached) AS recompute_from
FROM arrivals
GROUP BY code
