SELECT code, date, close, ma20, ma60, ma120,
    close / nullif(ma20, 0) * 100 AS disparity20,
    close / nullif(ma60, 0) * 100 AS disparity60,
    close / nullif(ma120, 0) * 100 AS disparity120,
    mid_band, upper_band, lower_band, close < round(lower_band, 6) AS below_band
FROM ${moving_averages} JOIN ${bollinger_bands} USING (code, date, close)
WHERE date = (SELECT max(date) FROM daily_price WHERE date <= DATE '2023-08-08')
