-- What is clustered: each investor class's share of a ticker's absolute net buying.
WITH activity AS (
    SELECT code, sum(abs(coalesce(COLUMNS(* EXCLUDE (code, date, tot)), 0)))
    FROM daily_agent
    GROUP BY code
), listed AS (
    SELECT code, [*COLUMNS(* EXCLUDE (code))] AS sums FROM activity
)
SELECT code, list_transform(sums, lambda s: s / list_sum(sums)) AS profile
FROM listed
WHERE list_sum(sums) > 0
