-- The closed trades of at least one share, with their returns in percent.
SELECT *, net_profit / (abs(shares) * entry_price) * 100 AS return_pct
FROM ${all_rule_trades}
WHERE exit_date IS NOT NULL AND shares <> 0
