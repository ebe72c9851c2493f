-- Each rule's account per code after every traded bar.
WITH trades AS ${all_rule_trades}, fills AS (
    SELECT rule_id, code, entry_date AS date, shares AS bought, entry_price AS price FROM trades
    UNION ALL
    SELECT rule_id, code, exit_date, -shares, exit_price FROM trades WHERE exit_date IS NOT NULL
), daily AS (
    SELECT rule_id, code, date, sum(bought) AS bought, sum(fills.bought * price) AS paid,
        sum(abs(fills.bought) * price) AS turnover
    FROM fills
    GROUP BY rule_id, code, date
), days AS (
    SELECT code, date, close, unnest(['rsi', 'bollinger', 'sma']) AS rule_id,
        unnest([100000000, 20000000, 1000]) AS start, unnest([0.00015, 0.00015, 0]) AS commission
    FROM ${traded_bars}
), accounts AS (
    SELECT rule_id, code, date, close, start, coalesce(sum(bought) OVER w, 0)::BIGINT AS holding,
        (start - coalesce(sum(paid + turnover * commission) OVER w, 0))::DOUBLE AS cash,
        cash + holding * close AS equity
    FROM days LEFT JOIN daily USING (rule_id, code, date)
    WINDOW w AS (PARTITION BY rule_id, code ORDER BY date)
)
SELECT *, equity / max(equity) OVER (PARTITION BY rule_id, code ORDER BY date) - 1 AS drawdown
FROM accounts
