WITH decisions AS (
    SELECT *, if(date <= DATE '2022-12-31', 'train', 'test') AS span FROM ${period_decisions}
), results AS ${profits_of_decisions}
SELECT code, period, train.profit AS train_profit, test.profit AS test_profit
FROM results train JOIN results test USING (code, period)
WHERE train.span = 'train' AND test.span = 'test'
QUALIFY row_number() OVER (PARTITION BY code ORDER BY train.profit DESC, period) = 1
