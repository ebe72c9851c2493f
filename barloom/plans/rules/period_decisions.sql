-- From bar 34, whether each period's rule wants to hold; null where the close is on the average.
WITH bars AS (
    SELECT *, list(close) OVER (PARTITION BY code ORDER BY date ROWS 29 PRECEDING) AS closes
    FROM ${traded_bars}
), per_period AS (
    SELECT *, unnest([5, 10, 15, 20, 25, 30]) AS period FROM bars WHERE bar_no >= 34
)
SELECT code, date, open, close, period,
    nullif(close * period - list_sum(closes[-period:]), 0) > 0 AS wants
FROM per_period
