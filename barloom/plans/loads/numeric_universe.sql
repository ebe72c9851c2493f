-- The latest listed codes that are all digits.
SELECT code, name, market FROM ${latest_listing} WHERE regexp_full_match(code, '[0-9]+')
