WITH days AS (
    SELECT code, name, date, close, inst_net, foreign_net
    FROM ${flow_days} JOIN company_info USING (code)
    WHERE date > DATE '2023-04-10' AND date <= DATE '2023-08-10'
)
SELECT * FROM ${panel_of_days}
