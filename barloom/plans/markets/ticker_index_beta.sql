WITH indices AS (
    SELECT DISTINCT code AS index_code, date, close AS level
    FROM index_price
    WHERE close > 0 AND isfinite(close)
), bars AS (
    SELECT code, date, close, unnest((SELECT list(DISTINCT index_code) FROM indices)) AS index_code
    FROM daily_price
    WHERE close > 0
), observed AS (
    SELECT code, b.index_code, (close / lag(close) OVER w - 1) * 100 AS y,
        (level / lag(level) OVER w - 1) * 100 AS x
    FROM bars b ASOF JOIN indices i ON i.index_code = b.index_code AND b.date >= i.date
    WINDOW w AS (PARTITION BY code, b.index_code ORDER BY b.date)
)
SELECT code, index_code, count(*) AS n,
    CASE WHEN min(x) < max(x) THEN if(min(y) < max(y), regr_slope(y, x), 0) END AS beta,
    avg(y) - beta * avg(x) AS alpha,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS r
FROM observed
WHERE x IS NOT NULL
GROUP BY code, index_code
HAVING n >= 20
