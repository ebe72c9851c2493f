-- The position after each numbered row of "signals", which the including statement defines.
WITH RECURSIVE steps AS (
    SELECT code, bar_no, entry_signal AS holding, false AS held FROM signals WHERE bar_no = 1
    UNION ALL
    SELECT b.code, b.bar_no, if(s.holding, NOT exit_signal, entry_signal), s.holding
    FROM steps s JOIN signals b ON b.code = s.code AND b.bar_no = s.bar_no + 1
)
SELECT *, CASE WHEN holding > held THEN 'enter' WHEN holding < held THEN 'exit' END AS action
FROM signals JOIN steps USING (code, bar_no)
