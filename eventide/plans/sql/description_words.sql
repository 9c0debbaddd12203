WITH v AS (SELECT DISTINCT product_id, version_time, name, category, price, active, description FROM product_versions WHERE description IS NOT NULL),
w AS (SELECT product_id, version_time, unnest(list_filter(regexp_split_to_array(description, '[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+'), lambda x: x <> '')) AS word,
  generate_subscripts(list_filter(regexp_split_to_array(description, '[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+'), lambda x: x <> ''), 1) AS position FROM v)
SELECT product_id, version_time, CAST(position AS INTEGER) AS position, word FROM w
