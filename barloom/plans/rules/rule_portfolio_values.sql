SELECT rule_id, code, date, close, holding, cash, equity AS portfolio_value
FROM ${all_rule_accounts}
WHERE rule_id <> 'rsi'
