WITH batch AS (
    SELECT * FROM ${flow_file_days} WHERE date BETWEEN DATE '2022-01-01' AND DATE '2023-08-30'
)
SELECT * FROM daily_agent ANTI JOIN batch USING (code, date) UNION ALL SELECT * FROM batch
