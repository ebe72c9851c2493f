SELECT code, market, name, sector, replace(industry, '''', ' ') AS industry,
    DATE '2023-08-31' AS last_update
FROM ${latest_listing}
WHERE NOT contains(name, 'WR')
