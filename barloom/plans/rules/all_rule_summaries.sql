-- Each rule's summary per code.
WITH by_bar AS (
    SELECT code, rule_id, max(start)::DOUBLE AS start_value, arg_max(equity, date) AS final_value,
        (final_value / start_value - 1) * 100 AS return_pct,
        (arg_max(close, date) / arg_min(close, date) - 1) * 100 AS buy_hold_pct,
        min(drawdown) AS max_drawdown, avg((holding <> 0)::INTEGER) * 100 AS exposure_pct
    FROM ${all_rule_accounts}
    GROUP BY rule_id, code
), by_trade AS (
    SELECT rule_id, code, count(*) AS trades, avg((return_pct > 0)::INTEGER) * 100 AS win_rate_pct,
        max(return_pct) AS best_trade_pct, min(return_pct) AS worst_trade_pct,
        avg(return_pct) AS mean_trade_pct
    FROM ${closed_trades}
    GROUP BY rule_id, code
)
SELECT * REPLACE (coalesce(trades, 0) AS trades) FROM by_bar LEFT JOIN by_trade USING (rule_id, code)
