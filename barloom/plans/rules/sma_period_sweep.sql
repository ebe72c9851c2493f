WITH decisions AS (
    SELECT *, 'all' AS span FROM ${period_decisions}
), every_period AS (
    SELECT code, unnest([5, 10, 15, 20, 25, 30]) AS period
    FROM (SELECT DISTINCT code FROM ${traded_bars})
), results AS (
    SELECT code, period, coalesce(entries, 0) AS entries, coalesce(profit, 0) AS profit
    FROM every_period LEFT JOIN ${profits_of_decisions} USING (code, period)
)
SELECT *, row_number() OVER (PARTITION BY code ORDER BY profit DESC, period)::INTEGER AS place
FROM results
