WITH bars AS (
    SELECT coalesce(market, 'unknown') AS market, date, chg, volume
    FROM daily_price LEFT JOIN company_info USING (code)
    WHERE chg IS NOT NULL AND volume > 0
), shares AS (
    SELECT *, 2 * sum(volume) OVER (PARTITION BY market, date ORDER BY chg)
        >= sum(volume) OVER (PARTITION BY market, date) AS holds_half
    FROM bars
)
SELECT market, date, count(*) AS n, sum(volume)::BIGINT AS total_volume,
    avg(chg::DOUBLE) AS mean_chg, (min(chg) FILTER (holds_half))::DOUBLE AS stat
FROM shares
GROUP BY market, date
