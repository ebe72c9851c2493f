WITH bars AS ${traded_bars}, decisions AS (
    (WITH signals AS ${bollinger_signals}
        SELECT 'bollinger' AS rule_id, code, date, action FROM ${positions_of_signals})
    UNION ALL
    (WITH signals AS ${average_signals} SELECT 'sma', code, date, action FROM ${positions_of_signals})
), held AS (
    SELECT * EXCLUDE (close), CASE action WHEN 'enter' THEN 'buy' WHEN 'exit' THEN 'sell' END AS pending
    FROM ${all_rule_accounts} LEFT JOIN decisions USING (rule_id, code, date)
)
SELECT code, date, close, macd_line, signal_line, atr, zero_seeded_rsi AS rsi,
    r.holding AS rsi_holding, r.equity AS rsi_equity,
    b.holding AS bollinger_holding, b.equity AS bollinger_value, b.pending AS bollinger_order,
    s.holding AS sma_holding, s.equity AS sma_value, s.pending AS sma_order
FROM ${indicators_of_bars}
JOIN held r USING (code, date) JOIN held b USING (code, date) JOIN held s USING (code, date)
WHERE r.rule_id = 'rsi' AND b.rule_id = 'bollinger' AND s.rule_id = 'sma'
QUALIFY date = max(date) OVER (PARTITION BY code)
