WITH falls AS (
    SELECT *, equity - max(equity) OVER (PARTITION BY rule_id, code ORDER BY date) AS fall
    FROM ${all_rule_accounts}
), capitals AS (
    SELECT rule_id, code, greatest(max(start - cash), 0) AS capital_used,
        arg_max(equity - start, date) / nullif(capital_used, 0) * 100 AS return_on_capital_pct,
        min(fall) / nullif(capital_used, 0) * 100 AS drawdown_on_capital_pct
    FROM falls
    GROUP BY rule_id, code
)
SELECT * FROM ${all_rule_summaries} JOIN capitals USING (rule_id, code) WHERE rule_id <> 'rsi'
