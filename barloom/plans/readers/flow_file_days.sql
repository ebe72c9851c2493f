-- The last good line of the latest flow file per code and date.
WITH picked AS (
    SELECT file_id, line_no, code, cells[list_position(header, '날짜')] AS day, list_transform(
        ['금융투자', '보험', '투신', '사모', '은행', '기타금융',
            '연기금 등', '기타법인', '개인', '외국인', '기타외국인', '전체'],
        lambda h: cells[coalesce(list_position(header, h), list_position(header, replace(h, ' ', '')))]
    ) AS texts
    FROM ${file_lines}
    WHERE kind = 'flows' AND code IS NOT NULL AND len(cells) = len(header)
), typed AS (
    SELECT file_id, line_no, code, try_cast(day AS DATE) AS date, list_transform(
        texts, lambda t: CASE WHEN regexp_full_match(t, '-?[0-9]+') THEN try_cast(t AS BIGINT) END
    ) AS v
    FROM picked
    WHERE regexp_full_match(day, '\d{4}-\d{2}-\d{2}')
)
SELECT code, date, v[1] AS kt, v[2] AS bh, v[3] AS ts, v[4] AS sm, v[5] AS bk, v[6] AS ek,
    v[7] AS yk, v[8] AS eb, v[9] AS pe, v[10] AS fr, v[11] AS ef, v[12] AS tot
FROM typed
WHERE date IS NOT NULL AND list_count(v) = 12
QUALIFY row_number() OVER (PARTITION BY code, date ORDER BY file_id DESC, line_no DESC) = 1
