-- The latest fetch per code and date.
SELECT * FROM ${fetches} QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY code, date)
