WITH signals AS ${bollinger_signals}
SELECT *, shares * (exit_price - entry_price) AS gross_profit,
    (gross_profit - 0.00015 * (shares * (entry_price + exit_price)))::DOUBLE AS net_profit
FROM ${trades_of_signals}
