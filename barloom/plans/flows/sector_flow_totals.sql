WITH per_ticker AS (
    SELECT coalesce(sector, 'unknown') AS sector, date_trunc('month', a.date)::DATE AS month, a.code,
        sum(coalesce(ts, 0) + coalesce(sm, 0) + coalesce(yk, 0)) AS inst,
        sum(coalesce(fr, 0)) AS foreigners, sum(coalesce(pe, 0)) AS retail
    FROM daily_agent a ASOF LEFT JOIN ${corrected_listings} l ON l.code = a.code AND a.date >= l.date
    GROUP BY ALL
)
SELECT sector, month, count(*) AS codes, sum(inst)::BIGINT AS inst_net,
    sum(foreigners)::BIGINT AS foreign_net, sum(retail)::BIGINT AS retail_net,
    first(code ORDER BY inst + foreigners DESC, code) AS top_code
FROM per_ticker
GROUP BY sector, month
