WITH batch AS (
    SELECT f.* REPLACE (coalesce(f.chg, if(f.close = s.close, s.chg, NULL)) AS chg)
    FROM ${storable_file_bars} f LEFT JOIN daily_price s USING (code, date)
)
SELECT * FROM daily_price ANTI JOIN batch USING (code, date) UNION ALL SELECT * FROM batch
