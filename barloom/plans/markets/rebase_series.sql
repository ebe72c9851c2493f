WITH series AS (
    SELECT source, code, date, close FROM ${all_series} WHERE isfinite(close)
), bases AS (
    SELECT source, code, close AS base FROM series WHERE date = DATE '2004-01-05' AND close <> 0
)
SELECT series.*, close / base * 100 AS rebased FROM series LEFT JOIN bases USING (source, code)
