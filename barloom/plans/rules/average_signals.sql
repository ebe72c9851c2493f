-- The traded bars with the signals and the size of the moving-average rule.
SELECT *, 10::BIGINT AS shares, bar_no >= 34 AND close > avg(close) OVER w AS entry_signal,
    bar_no >= 34 AND close < avg(close) OVER w AS exit_signal
FROM ${traded_bars}
WINDOW w AS (PARTITION BY code ORDER BY date ROWS 14 PRECEDING)
