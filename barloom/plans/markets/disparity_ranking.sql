WITH bars AS (
    SELECT *, sum(close) OVER (PARTITION BY code ORDER BY date ROWS 59 PRECEDING) AS total,
        close * 6000 / total AS disparity
    FROM ${closing_bars}
)
SELECT date, row_number() OVER (PARTITION BY date ORDER BY disparity, code)::INTEGER AS place,
    code, close, disparity
FROM bars
WHERE bar_no >= 60 AND total > 0
QUALIFY place <= 10
