WITH bars AS ${closing_bars}
SELECT code, date, close, wma FROM ${indicators_of_bars}
