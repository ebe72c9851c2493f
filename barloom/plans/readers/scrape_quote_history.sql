WITH grids AS (
    SELECT fetch_id, code, page, list_transform(
        regexp_extract_all(regexp_extract(html, '(?is)<table\b.*?</table>'), '(?is)<tr\b.*?</tr>'),
        lambda r: list_transform(
            regexp_extract_all(r, '(?is)<t[dh]\b[^>]*>(.*?)</t[dh]>', 1),
            lambda c: regexp_replace(
                replace(regexp_replace(c, '<[^>]*>', '', 'g'), '&nbsp;', ' '), '^\s+|\s+$', '', 'g'))
    ) AS grid
    FROM quote_pages
), lines AS (
    SELECT fetch_id, code, page, grid[1] AS header, unnest(grid[2:]) AS cells,
        generate_subscripts(grid[2:], 1) AS row_no
    FROM grids
), typed AS (
    SELECT *, try_strptime(cells[list_position(header, '날짜')], '%Y.%m.%d')::DATE AS date,
        list_transform(cells, lambda t: CASE
            WHEN regexp_full_match(t, '\d+(,\d+)*') THEN try_cast(replace(t, ',', '') AS BIGINT)
        END) AS v
    FROM lines
    WHERE len(cells) = 7
)
SELECT code, date, v[list_position(header, '시가')] AS open, v[list_position(header, '고가')] AS high,
    v[list_position(header, '저가')] AS low, v[list_position(header, '종가')] AS close,
    v[list_position(header, '거래량')] AS volume, page
FROM typed
WHERE date IS NOT NULL AND list_count(v) = 6
QUALIFY row_number() OVER (PARTITION BY code, date ORDER BY fetch_id DESC, row_no) = 1
