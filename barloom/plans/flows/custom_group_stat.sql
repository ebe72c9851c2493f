WITH days AS (
    SELECT code, chg, inst_net + foreign_net AS net FROM ${flow_days} WHERE chg IS NOT NULL
), ranked AS (
    SELECT code,
        rank() OVER (PARTITION BY code ORDER BY chg) + (count(*) OVER (PARTITION BY code, chg) - 1) / 2 AS x,
        rank() OVER (PARTITION BY code ORDER BY net) + (count(*) OVER (PARTITION BY code, net) - 1) / 2 AS y
    FROM days
)
SELECT code, count(*) AS n, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS stat
FROM ranked
GROUP BY code
