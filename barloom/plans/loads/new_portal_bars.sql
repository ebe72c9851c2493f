-- The portal's bars of the listed codes, from the high-water mark on.
SELECT * FROM ${portal_bars}
WHERE code IN (SELECT code FROM ${numeric_universe}) AND date >= ${high_water_mark}
