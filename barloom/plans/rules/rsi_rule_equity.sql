SELECT code, date, close, holding, cash, equity, drawdown
FROM ${all_rule_accounts}
WHERE rule_id = 'rsi'
