WITH signals AS (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY date) AS bar_no,
        bar_no >= 34 AND regime IS NOT DISTINCT FROM 'over' AS entry_signal,
        bar_no >= 34 AND regime IS NOT DISTINCT FROM 'under' AS exit_signal
    FROM ${sma_regime}
)
SELECT code, date, close, sma, regime,
    CASE action WHEN 'enter' THEN 'buy' WHEN 'exit' THEN 'sell' END AS action, holding
FROM ${positions_of_signals}
