WITH kept AS (
    SELECT * FROM ${flow_days} WHERE close IS NOT NULL
), look_backs AS (
    SELECT today.code, today.date, past.close, sum(past.inst_net) OVER w AS inst_cum,
        sum(past.foreign_net) OVER w AS foreign_cum
    FROM kept today JOIN kept past ON past.code = today.code
        AND past.date > today.date - INTERVAL 4 MONTH AND past.date <= today.date
    WINDOW w AS (PARTITION BY today.code, today.date ORDER BY past.date)
), correlated AS (
    SELECT code, date, count(*) AS days, corr(close, inst_cum) AS corr_inst,
        corr(close, foreign_cum) AS corr_foreign
    FROM look_backs
    GROUP BY code, date
    HAVING days >= 5 AND min(close) < max(close) AND min(inst_cum) < max(inst_cum)
        AND min(foreign_cum) < max(foreign_cum)
)
SELECT *, ${leader} AS leader FROM correlated
