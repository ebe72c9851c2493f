-- The least-squares line of every filled pair, with its standard errors.
SELECT index_code, code, count(*) AS n,
    CASE WHEN min(x) < max(x) THEN if(min(y) < max(y), regr_slope(y, x), 0) END AS slope,
    avg(y) - slope * avg(x) AS intercept,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS r,
    r * r AS r_squared,
    CASE WHEN n > 2 THEN sqrt(abs(1 - r_squared) * var_pop(y) / var_pop(x) / (n - 2)) END AS slope_stderr,
    slope_stderr * sqrt(avg(x * x)) AS intercept_stderr
FROM ${filled_pairs}
GROUP BY index_code, code
