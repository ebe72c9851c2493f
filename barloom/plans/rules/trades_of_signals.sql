-- The trades of "signals", each decision filled at the next bar's open.
WITH fills AS (
    SELECT d.code, d.action, d.shares, f.date, f.open
    FROM ${positions_of_signals} d JOIN signals f ON f.code = d.code AND f.bar_no = d.bar_no + 1
    WHERE d.action IS NOT NULL
)
SELECT code, ((row_number() OVER w + 1) // 2)::INTEGER AS trade_no, date AS entry_date,
    open AS entry_price, shares, lead(date) OVER w AS exit_date, lead(open) OVER w AS exit_price
FROM fills
WINDOW w AS (PARTITION BY code ORDER BY date)
QUALIFY action = 'enter'
