WITH bars AS ${closing_bars}
SELECT code, date, close, zero_seeded_rsi AS rsi FROM ${indicators_of_bars}
