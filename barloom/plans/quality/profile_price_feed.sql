WITH measures AS (
    SELECT unnest(['open', 'high', 'low', 'close', 'volume', 'traded_value', 'chg']) AS column_name,
        unnest([open, high, low, close, volume, traded_value, chg]) AS value
    FROM price_feed
), others AS (
    SELECT count(*) AS row_count,
        [count(feed_id), count(fetched_at), count(provider), count(code), count(date)] AS counts
    FROM price_feed
)
SELECT column_name, if(column_name = 'chg', 'double', 'bigint') AS data_type, count(*) AS row_count,
    count(*) FILTER (NOT isnan(value)) AS non_null, min(finite) AS min_value,
    max(finite) AS max_value, avg(finite) AS mean_value, stddev_samp(finite) AS std_dev
FROM (SELECT *, CASE WHEN isfinite(value) THEN value END AS finite FROM measures)
GROUP BY column_name
UNION ALL
SELECT unnest(['feed_id', 'fetched_at', 'provider', 'code', 'date']),
    unnest(['bigint', 'timestamp', 'string', 'string', 'date']), row_count, unnest(counts),
    NULL, NULL, NULL, NULL
FROM others
