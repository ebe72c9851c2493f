WITH flows AS ${load_daily_agent}, gaps AS (
    SELECT code, date FROM ${load_daily_price} ANTI JOIN flows USING (code, date)
    WHERE date BETWEEN (SELECT coalesce(min(date), DATE '2022-01-01') FROM flows) AND DATE '2023-08-30'
), offers AS (
    (
        SELECT 1 AS place, 'trades' AS source, * EXCLUDE (fetch_id) FROM ${fetches}
        WHERE COLUMNS(*) IS NOT NULL
        QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY code, date)
    )
    UNION ALL BY NAME
    SELECT 2 AS place, 'file' AS source, * FROM ${flow_file_days} WHERE date >= DATE '2022-01-01'
)
SELECT code, date, source, kt, bh, ts, sm, bk, ek, yk, eb, pe, fr, ef, tot
FROM gaps LEFT JOIN offers USING (code, date)
QUALIFY row_number() OVER (PARTITION BY code, date ORDER BY place) = 1
