WITH deliveries AS (
    SELECT DISTINCT *, make_timestamp(epoch_us(fetched_at)) AS utc FROM price_feed
)
SELECT provider, date_trunc('hour', utc) AS hour_start, count(*) AS deliveries,
    count(*) FILTER (
        code IS NULL OR date IS NULL OR list_count([open, high, low, close, volume]) < 5
        OR chg IS NULL OR NOT isfinite(chg)
    ) AS incomplete,
    count(*) FILTER (date < utc::DATE) AS backdated, max(date) AS newest_date
FROM deliveries
GROUP BY provider, hour_start
