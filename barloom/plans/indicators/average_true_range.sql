WITH bars AS ${traded_bars}
SELECT code, date, true_range, atr FROM ${indicators_of_bars}
