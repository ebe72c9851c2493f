WITH usable AS (
    SELECT * FROM quote_pages WHERE regexp_matches(html, '(?i)<table[\s>]')
), pagers AS (
    SELECT code, url, greatest(1, try_cast(regexp_extract(
        html, '(?i:<td) class="pgRR">\s*(?i:<a href)="[^"]*=(\d+)"', 1) AS INTEGER)) AS last_page
    FROM usable
    WHERE page = 1
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY fetch_id DESC) = 1
), planned AS (
    SELECT *, unnest(generate_series(1, last_page))::INTEGER AS page FROM pagers
)
SELECT code, page, last_page, regexp_replace(url, '=[^=]*$', '=' || page) AS url,
    EXISTS (SELECT 1 FROM usable u WHERE u.code = p.code AND u.page = p.page) AS landed
FROM planned p
