WITH marks AS (
    SELECT code, coalesce(max(date), DATE '2022-01-01') AS start_date
    FROM ${ticker_universe} LEFT JOIN daily_price USING (code)
    GROUP BY code
), batch AS (
    SELECT b.* FROM ${exchange_bars} b JOIN marks USING (code)
    WHERE date BETWEEN start_date AND DATE '2023-08-30'
), added AS (
    SELECT * FROM batch ANTI JOIN daily_price USING (code, date)
), latest AS (
    SELECT code, date AS last_date, close AS last_close
    FROM (SELECT * FROM daily_price ANTI JOIN batch USING (code, date) UNION ALL SELECT * FROM batch)
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY date DESC) = 1
)
SELECT code, start_date,
    (SELECT count(*) FROM batch WHERE batch.code = marks.code) AS loaded,
    (SELECT count(*) FROM added WHERE added.code = marks.code) AS inserted,
    last_date, last_close
FROM marks LEFT JOIN latest USING (code)
