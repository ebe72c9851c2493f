-- Purchases and profit per code, period and span of "decisions", from the cash paid and received.
WITH decided AS (
    SELECT *, coalesce(last_value(wants IGNORE NULLS) OVER w, false)::INTEGER * 10 AS ordered
    FROM decisions
    WINDOW w AS (PARTITION BY code, period, span ORDER BY date)
), filled AS (
    SELECT *, lag(ordered, 1, 0) OVER w AS held, held - lag(ordered, 2, 0) OVER w AS bought
    FROM decided
    WINDOW w AS (PARTITION BY code, period, span ORDER BY date)
)
SELECT code, period, span, count(*) FILTER (bought > 0) AS entries,
    (arg_max(held * close, date) - sum(bought * open))::BIGINT AS profit
FROM filled
GROUP BY code, period, span
