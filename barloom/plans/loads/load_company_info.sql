WITH listed AS ${ticker_universe}
SELECT * FROM company_info ANTI JOIN listed USING (code)
UNION ALL
SELECT *, DATE '2023-08-30' FROM listed
