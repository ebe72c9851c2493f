-- The p-value integrates the density of asin(r), cos^(n-3), by the midpoint rule.
SELECT *, CASE WHEN n > 2 AND r IS NOT NULL THEN
    2 * exp(lgamma((n - 1) / 2) - lgamma((n - 2) / 2)) / sqrt(pi()) * acos(least(abs(r), 1))
    * list_avg(list_transform(
        range(200000), lambda i: pow(sin(acos(least(abs(r), 1)) * (i + 0.5) / 200000), n - 3)))
END AS p_value
FROM ${level_regressions}
