WITH stored AS (
    SELECT 'company_info' AS table_name, code, NULL::DATE AS date FROM company_info
    UNION ALL SELECT 'daily_price', code, date FROM daily_price
    UNION ALL SELECT 'daily_agent', code, date FROM daily_agent
)
SELECT table_name, count(code) AS row_count, count(DISTINCT code) AS codes,
    min(date) AS first_date, max(date) AS last_date
FROM (VALUES ('company_info'), ('daily_price'), ('daily_agent')) names(table_name)
LEFT JOIN stored USING (table_name)
GROUP BY table_name
