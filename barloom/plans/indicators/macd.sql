WITH bars AS ${closing_bars}
SELECT code, date, close, macd_line, signal_line, histogram FROM ${indicators_of_bars}
