-- The tickers of the two main markets on 2023-08-30.
SELECT code, name, market
FROM ${corrected_listings}
WHERE date = DATE '2023-08-30' AND market IN ('KOSPI', 'KOSDAQ')
