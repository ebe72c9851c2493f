WITH bars AS ${traded_bars}
SELECT code, date, close, sma AS sma15, ema AS ema25, wma AS wma25, slow_k, slow_d, macd_line,
    signal_line, histogram, rsi, rsi_smoothed, atr
FROM ${indicators_of_bars}
QUALIFY date = max(date) OVER (PARTITION BY code)
