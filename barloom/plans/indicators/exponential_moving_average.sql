WITH bars AS ${closing_bars}
SELECT code, date, close, ema FROM ${indicators_of_bars}
