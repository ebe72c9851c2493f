-- The complete bars with their reversal signal and their outcome over the next twenty.
WITH bars AS (
    SELECT *, row_number() OVER w AS bar_no, avg(close) OVER (w ROWS 19 PRECEDING) AS ma20,
        avg(volume) OVER (w ROWS 19 PRECEDING) AS vma20, count(*) OVER ahead = 20 AS horizon_complete,
        CASE WHEN horizon_complete THEN max(high) OVER ahead END AS forward_high
    FROM daily_price
    WHERE COLUMNS(['open', 'high', 'low', 'close', 'volume']) IS NOT NULL
    WINDOW w AS (PARTITION BY code ORDER BY date),
        ahead AS (PARTITION BY code ORDER BY date ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
)
SELECT *, coalesce(close * 1.033 < forward_high, false) AS success,
    bar_no >= 244 AND ma20 > lag(ma20, 1) OVER w AND lag(ma20, 1) OVER w < lag(ma20, 2) OVER w
        AND lag(ma20, 2) OVER w < lag(ma20, 3) OVER w AND lag(ma20, 3) OVER w < lag(ma20, 4) OVER w
        AND volume > 2 * vma20 AND close > open AND open > 0 AS signal
FROM bars
WINDOW w AS (PARTITION BY code ORDER BY date)
