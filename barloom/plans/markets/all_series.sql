-- The rows of the indices and the world series since 2004-01-04, each once.
SELECT 'index' AS source, * FROM index_price WHERE date >= DATE '2004-01-04'
UNION
SELECT 'world', * FROM world_price WHERE date >= DATE '2004-01-04'
