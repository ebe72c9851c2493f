-- The bars that the price load of 2023-08-30 writes.
SELECT * FROM ${exchange_bars}
WHERE code IN (SELECT code FROM ${ticker_universe})
    AND date BETWEEN ${high_water_mark} AND DATE '2023-08-30'
