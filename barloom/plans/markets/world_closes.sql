-- The usable closes of the world series.
SELECT code, date, close FROM ${all_series} WHERE source = 'world' AND isfinite(close)
