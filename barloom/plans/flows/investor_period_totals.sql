WITH counted AS (
    SELECT * REPLACE (if(investor = '연기금등', '연기금 등', investor) AS investor)
    FROM (SELECT DISTINCT * FROM investor_trades)
    WHERE date BETWEEN DATE '2023-08-02' AND DATE '2023-08-03'
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY code, date)
)
SELECT code, investor, sum(sell)::BIGINT AS sell, sum(buy)::BIGINT AS buy, sum(net)::BIGINT AS net,
    count(DISTINCT date) AS days
FROM counted
GROUP BY code, investor
