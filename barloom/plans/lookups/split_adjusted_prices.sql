WITH bars AS (
    SELECT *, lag(close) OVER w * (1 + coalesce(chg::DOUBLE, 0) / 100) / close AS ratio,
        day_no - lag(day_no) OVER w - 1 + (chg IS NULL)::INTEGER AS unknown_days
    FROM (SELECT *, dense_rank() OVER (ORDER BY date) AS day_no FROM daily_price)
    WHERE close > 0
    WINDOW w AS (PARTITION BY code ORDER BY date)
), judged AS (
    SELECT code, date, close, CASE
        WHEN ratio IS NULL OR ratio <= 0 OR (ratio > 1 / 1.4 AND ratio < 1.4) THEN NULL
        WHEN unknown_days = 0 THEN 'split'
        WHEN ratio * pow(0.7, unknown_days) >= 1.4 OR ratio * pow(1.3, unknown_days) <= 1 / 1.4
            THEN 'estimated_split'
        ELSE 'unjudged'
    END AS jump, if(jump <> 'unjudged', ratio, NULL) AS split_ratio
    FROM bars
)
SELECT *, close / coalesce(
    (SELECT product(s.split_ratio) FROM judged s WHERE s.code = b.code AND s.date > b.date), 1
) AS adj_close
FROM judged b
