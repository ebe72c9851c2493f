WITH bars AS ${traded_bars}
SELECT code, date, raw_k, slow_k, slow_d FROM ${indicators_of_bars}
