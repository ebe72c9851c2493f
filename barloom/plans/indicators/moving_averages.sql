WITH averaged AS (
    SELECT code, date, close,
        CASE WHEN bar_no >= 5 THEN avg(close) OVER (w ROWS 4 PRECEDING) END AS ma5,
        CASE WHEN bar_no >= 20 THEN avg(close) OVER (w ROWS 19 PRECEDING) END AS ma20,
        CASE WHEN bar_no >= 60 THEN avg(close) OVER (w ROWS 59 PRECEDING) END AS ma60,
        CASE WHEN bar_no >= 120 THEN avg(close) OVER (w ROWS 119 PRECEDING) END AS ma120,
        CASE WHEN bar_no >= 240 THEN avg(close) OVER (w ROWS 239 PRECEDING) END AS ma240,
        CASE WHEN count(volume) OVER (w ROWS 19 PRECEDING) = 20
            THEN avg(volume) OVER (w ROWS 19 PRECEDING)
        END AS vma20
    FROM ${closing_bars}
    WINDOW w AS (PARTITION BY code ORDER BY date)
)
SELECT *, ma20 - lag(ma20) OVER (PARTITION BY code ORDER BY date) AS ma20_slope FROM averaged
