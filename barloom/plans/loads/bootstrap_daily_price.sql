SELECT * FROM ${exchange_bars}
WHERE code IN (SELECT code FROM ${ticker_universe})
    AND date BETWEEN DATE '2022-01-01' AND DATE '2023-08-30'
