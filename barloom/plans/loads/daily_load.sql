WITH counts AS (
    SELECT 'company_info' AS table_name, (SELECT count(*) FROM company_info) AS rows_before,
        count(*) - count(stored.code) AS inserted, count(stored.code) AS replaced
    FROM ${ticker_universe} batch LEFT JOIN company_info stored USING (code)
    UNION ALL
    SELECT 'daily_price', (SELECT count(*) FROM daily_price),
        count(*) - count(stored.code), count(stored.code)
    FROM ${new_exchange_bars} batch LEFT JOIN daily_price stored USING (code, date)
    UNION ALL
    SELECT 'daily_agent', (SELECT count(*) FROM daily_agent),
        count(*) - count(stored.code), count(stored.code)
    FROM ${new_flows} batch LEFT JOIN daily_agent stored USING (code, date)
)
SELECT *, rows_before + inserted AS rows_after FROM counts
