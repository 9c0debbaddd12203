WITH v AS (SELECT DISTINCT ON (product_id, version_time, description) product_id, version_time, description FROM product_versions WHERE description IS NOT NULL),
w AS (SELECT product_id, version_time, list_filter(regexp_split_to_array(description, '[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+'), lambda x: x <> '') AS ws FROM v),
c AS (SELECT product_id, version_time, CAST(len(ws) AS INTEGER) AS words,
  CAST(len(list_filter(ws, lambda x: regexp_full_match(x, '\p{Latin}+'))) AS INTEGER) AS latin_words,
  CAST(len(list_filter(ws, lambda x: regexp_full_match(x, '\p{Cyrillic}+'))) AS INTEGER) AS cyrillic_words FROM w)
SELECT *, CASE WHEN latin_words > cyrillic_words THEN 'latin' WHEN cyrillic_words > latin_words THEN 'cyrillic' ELSE 'mixed' END AS dominant FROM c
