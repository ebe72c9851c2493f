WITH bars AS ${closing_bars}
SELECT code, date, close, rsi, rsi_smoothed FROM ${indicators_of_bars}
