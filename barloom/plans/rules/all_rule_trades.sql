-- The trades of the three rules, with short positions as negative shares.
SELECT 'rsi' AS rule_id, code, entry_date, entry_price, if(side = 'long', shares, -shares) AS shares,
    exit_date, exit_price, net_profit
FROM ${rsi_rule_trades}
UNION ALL
SELECT 'bollinger', code, entry_date, entry_price, shares, exit_date, exit_price, net_profit
FROM ${bollinger_rule_trades}
UNION ALL
SELECT 'sma', code, entry_date, entry_price, shares, exit_date, exit_price, profit
FROM ${sma_rule_trades}
