WITH bars AS ${closing_bars}, members AS (
    SELECT DISTINCT * FROM watchlists WHERE code IN (SELECT code FROM bars)
), pairs AS (
    SELECT list_id, a.code AS code_a, b.code AS code_b
    FROM members a JOIN members b USING (list_id)
    WHERE a.code <= b.code
), correlated AS (
    SELECT code_a, code_b, count(*) AS n,
        CASE WHEN min(a.close) < max(a.close) AND min(b.close) < max(b.close)
            THEN corr(a.close, b.close)
        END AS r
    FROM (SELECT DISTINCT code_a, code_b FROM pairs)
    JOIN bars a ON a.code = code_a
    JOIN bars b ON b.code = code_b AND b.date = a.date
    GROUP BY code_a, code_b
)
SELECT list_id, code_a, code_b, coalesce(n, 0) AS n, r, r * r AS r_squared
FROM pairs LEFT JOIN correlated USING (code_a, code_b)
