SELECT DATE '2023-08-10' AS base_date, s.code, name, buy_power, leader, p.close AS pick_close,
    max(later.date) AS last_date,
    100 * (arg_max(later.close, later.date) / p.close - 1) AS return_pct,
    100 * (max(later.high) / p.close - 1) AS best_pct,
    100 * (min(later.low) / p.close - 1) AS worst_pct
FROM ${buy_power_screen} s
LEFT JOIN ${traded_bars} p ON p.code = s.code AND p.date = DATE '2023-08-10'
LEFT JOIN ${traded_bars} later
    ON later.code = p.code AND later.date > p.date AND later.date <= DATE '2023-08-17'
GROUP BY s.code, name, buy_power, leader, p.close
