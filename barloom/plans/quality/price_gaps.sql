WITH days AS (
    SELECT date, row_number() OVER (ORDER BY date) AS day_no
    FROM (SELECT DISTINCT date FROM daily_price)
), spans AS (
    SELECT code, min(date) AS first_date, max(date) AS last_date, max(last_update) AS last_update
    FROM daily_price LEFT JOIN company_info USING (code)
    GROUP BY code
), expected AS (
    SELECT * FROM spans JOIN days ON date BETWEEN first_date AND greatest(last_date, last_update)
), missing AS (
    SELECT *, day_no - row_number() OVER (PARTITION BY code ORDER BY date) AS run
    FROM expected ANTI JOIN daily_price USING (code, date)
)
SELECT code, min(date) AS gap_start, max(date) AS gap_end, count(*) AS missing_days,
    min(date) > last_date AS at_end
FROM missing
GROUP BY code, run, last_date
