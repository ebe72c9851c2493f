-- Every index (x) with every series of "world" (y) on the union of their dates, with the gaps filled.
WITH indices AS (
    SELECT code AS index_code, date, close FROM ${all_series} WHERE source = 'index' AND isfinite(close)
), pairs AS (
    SELECT code, unnest((SELECT list(DISTINCT index_code) FROM indices)) AS index_code
    FROM (SELECT DISTINCT code FROM world)
), xs AS (
    SELECT * FROM pairs JOIN indices USING (index_code)
), ys AS (
    SELECT * FROM pairs JOIN world USING (code)
)
SELECT index_code, code, date,
    coalesce(last(xs.close IGNORE NULLS) OVER back, last(xs.close IGNORE NULLS) OVER forth) AS x,
    coalesce(last(ys.close IGNORE NULLS) OVER back, last(ys.close IGNORE NULLS) OVER forth) AS y,
    xs.close IS NULL AS x_filled, ys.close IS NULL AS y_filled
FROM xs FULL JOIN ys USING (index_code, code, date)
WINDOW back AS (PARTITION BY index_code, code ORDER BY date DESC),
    forth AS (PARTITION BY index_code, code ORDER BY date)
