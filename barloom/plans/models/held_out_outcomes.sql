-- The bars that the outcome model scores, with what really happened.
SELECT code, date, close * 1.033 < max(high) OVER ahead AS success
FROM ${traded_bars}
WINDOW ahead AS (PARTITION BY code ORDER BY date ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
QUALIFY bar_no >= 60 AND count(*) OVER ahead = 20 AND date > DATE '2023-01-31'
