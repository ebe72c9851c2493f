WITH signals AS (
    SELECT code, date, row_number() OVER w AS bar_no,
        coalesce(close > lag(high) OVER w, false) AS entry_signal,
        coalesce(volume < lag(volume) OVER w, false) AS exit_signal
    FROM daily_price
    WINDOW w AS (PARTITION BY code ORDER BY date)
)
SELECT code, date, entry_signal, exit_signal, holding, action FROM ${positions_of_signals}
