WITH signals AS ${average_signals}
SELECT *, shares * (exit_price - entry_price) AS profit FROM ${trades_of_signals}
