WITH batch AS (
    SELECT * EXCLUDE (fetch_id) FROM ${fetches}
    WHERE COLUMNS(*) IS NOT NULL
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY code, date)
)
SELECT * FROM daily_agent ANTI JOIN batch USING (code, date) UNION ALL SELECT * FROM batch
