SELECT code, date, close,
    CASE WHEN bar_no >= 15
        THEN avg(close) OVER (PARTITION BY code ORDER BY date ROWS 14 PRECEDING)
    END AS sma,
    CASE WHEN close > sma THEN 'over' WHEN close < sma THEN 'under' END AS regime
FROM ${closing_bars}
