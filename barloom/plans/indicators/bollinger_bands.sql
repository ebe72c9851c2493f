SELECT code, date, close, CASE WHEN bar_no >= 20 THEN avg(close) OVER w END AS mid_band,
    mid_band + 2 * list_stddev_pop(list(close) OVER w) AS upper_band,
    mid_band - 2 * list_stddev_pop(list(close) OVER w) AS lower_band
FROM ${closing_bars}
WINDOW w AS (PARTITION BY code ORDER BY date ROWS 19 PRECEDING)
