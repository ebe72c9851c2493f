WITH bars AS ${traded_bars}
SELECT code, (row_number() OVER w)::INTEGER AS trade_no,
    if(zero_seeded_rsi < 30, 'long', 'short') AS side, date AS entry_date, close AS entry_price,
    100000000 // close AS shares, lead(date) OVER w AS exit_date, lead(close) OVER w AS exit_price,
    if(side = 'long', 1, -1) * shares * (exit_price - entry_price) AS gross_profit,
    (gross_profit - 0.00015 * (shares * (entry_price + exit_price)))::DOUBLE AS net_profit
FROM ${indicators_of_bars}
WHERE bar_no >= 60 AND (zero_seeded_rsi < 30 OR zero_seeded_rsi > 70)
WINDOW w AS (PARTITION BY code ORDER BY date)
