WITH RECURSIVE trades AS (
    SELECT code, trade_no, if(side = 'long', 1, -1) AS side, entry_date, entry_price, exit_price
    FROM ${rsi_rule_trades}
), stakes (code, trade_no, stake) AS (
    SELECT code, trade_no, 1e8 FROM trades WHERE trade_no = 1
    UNION ALL
    SELECT code, trade_no + 1, greatest(0, stake + stake / entry_price
        * (side * (exit_price - entry_price) - 0.00015 * (entry_price + exit_price)))
    FROM stakes JOIN trades USING (code, trade_no)
    WHERE exit_price IS NOT NULL
), staked AS (
    SELECT * FROM trades JOIN stakes USING (code, trade_no)
)
SELECT b.code, date, close, coalesce(
    stake + stake / entry_price * (side * (close - entry_price) - 0.00015 * entry_price), 1e8
) AS equity
FROM ${traded_bars} b ASOF LEFT JOIN staked s ON s.code = b.code AND b.date >= s.entry_date
