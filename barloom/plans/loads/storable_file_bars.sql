-- The bars of the downloaded files since 2022 that fit the price table, in its types.
WITH rounded AS (
    SELECT code, date, try_cast(round(COLUMNS(['open', 'high', 'low', 'close', 'volume'])) AS BIGINT),
        chg AS given_chg, try_cast(chg::VARCHAR AS DECIMAL(20, 5)) AS chg
    FROM ${read_bar_files}
    WHERE date >= DATE '2022-01-01'
)
SELECT * EXCLUDE (given_chg) FROM rounded
WHERE COLUMNS(['open', 'high', 'low', 'close', 'volume']) IS NOT NULL
    AND (given_chg IS NULL OR chg IS NOT NULL)
