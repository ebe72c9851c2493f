WITH days AS (
    SELECT code, date <= DATE '2023-06-30' AS training, chg::DOUBLE AS y, inst_net / 1e9 AS a,
        foreign_net / 1e9 AS b
    FROM ${flow_days}
    WHERE chg IS NOT NULL
), lines AS (
    -- The effect of b is that of the part of b which a does not explain.
    SELECT code, count(*) AS train_days, avg(y) AS baseline,
        (covar_pop(b, y) - regr_slope(b, a) * covar_pop(a, y))
            / (var_pop(b) * (1 - corr(a, b) ^ 2)) AS foreign_effect,
        regr_slope(y, a) - foreign_effect * regr_slope(b, a) AS inst_effect,
        avg(y) - inst_effect * avg(a) - foreign_effect * avg(b) AS intercept
    FROM days
    WHERE training
    GROUP BY code
    HAVING train_days >= 20 AND min(a) < max(a) AND min(b) < max(b) AND abs(corr(a, b)) < 0.999
)
SELECT code, train_days, count(y) AS test_days, intercept, inst_effect, foreign_effect,
    sqrt(avg((y - intercept - inst_effect * a - foreign_effect * b) ^ 2)) AS test_rmse,
    sqrt(avg((y - baseline) ^ 2)) AS baseline_rmse
FROM lines LEFT JOIN (SELECT * FROM days WHERE NOT training) USING (code)
GROUP BY code, train_days, intercept, inst_effect, foreign_effect
