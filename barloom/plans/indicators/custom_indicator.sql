WITH frames AS (
    SELECT *, list(close) OVER (PARTITION BY code ORDER BY date ROWS 19 PRECEDING) AS closes
    FROM ${closing_bars}
)
SELECT code, date, close, CASE WHEN bar_no >= 20
    THEN list_median(list_transform(closes, lambda c: abs(c - list_median(closes))))
END AS indicator_value
FROM frames
