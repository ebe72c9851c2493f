-- The non-blank lines of price and flow files, as lists of fields. No field holds a comma.
SELECT file_id, kind, code, list_transform(
    list_filter(string_split(ltrim(body, chr(65279)), chr(10)), lambda l: regexp_matches(l, '\S')),
    lambda l: list_transform(
        string_split(rtrim(l, chr(13)), ','), lambda f: regexp_replace(f, '^"(.*)"$', '\1'))
) AS lines
FROM provider_files
WHERE kind IN ('bars', 'flows')
