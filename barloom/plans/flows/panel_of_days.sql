-- Running sums, their means and correlations over "days", which the including statement defines.
WITH summed AS (
    SELECT *, (sum(inst_net) OVER w)::BIGINT AS inst_cum,
        (sum(foreign_net) OVER w)::BIGINT AS foreign_cum
    FROM days
    WHERE COLUMNS(*) IS NOT NULL
    WINDOW w AS (PARTITION BY code ORDER BY date)
)
SELECT *,
    CASE WHEN row_number() OVER w >= 5 THEN avg(inst_cum) OVER (w ROWS 4 PRECEDING) END AS inst_cum_ma5,
    CASE WHEN row_number() OVER w >= 5 THEN avg(foreign_cum) OVER (w ROWS 4 PRECEDING) END AS foreign_cum_ma5,
    nullif(corr(close, inst_cum) OVER (PARTITION BY code), 'NaN') AS corr_inst,
    nullif(corr(close, foreign_cum) OVER (PARTITION BY code), 'NaN') AS corr_foreign
FROM summed
WINDOW w AS (PARTITION BY code ORDER BY date)
