-- Every pair of tickers whose daily changes correlated above 0.8.
WITH series AS ${change_series}
SELECT a.code AS code_a, b.code AS code_b, corr(a.value, b.value) AS r
FROM series a JOIN series b ON a.date = b.date AND a.code < b.code
GROUP BY ALL
HAVING r > 0.8
