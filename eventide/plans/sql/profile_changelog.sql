WITH d AS (SELECT DISTINCT * FROM accounts),
g AS (SELECT user_id, updated_at, arg_max(name, CASE WHEN name IS NOT NULL THEN 1 END) AS name,
  arg_max(email, CASE WHEN email IS NOT NULL THEN 1 END) AS email,
  arg_max(home_country, CASE WHEN home_country IS NOT NULL THEN 1 END) AS home_country,
  arg_max(segment, CASE WHEN segment IS NOT NULL THEN 1 END) AS segment FROM d GROUP BY 1, 2),
f AS (SELECT user_id, updated_at,
  last_value(name IGNORE NULLS) OVER w AS name, last_value(email IGNORE NULLS) OVER w AS email,
  last_value(home_country IGNORE NULLS) OVER w AS home_country, last_value(segment IGNORE NULLS) OVER w AS segment
  FROM g WINDOW w AS (PARTITION BY user_id ORDER BY updated_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
c AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at) AS rn,
  lag(struct_pack(a := name, b := email, c := home_country, d := segment)) OVER (PARTITION BY user_id ORDER BY updated_at) AS prev FROM f),
e AS (SELECT user_id, updated_at, 0 AS i, '+I' AS op, name, email, home_country, segment FROM c WHERE rn = 1
  UNION ALL SELECT user_id, updated_at, 0, '-U', prev.a, prev.b, prev.c, prev.d FROM c
    WHERE rn > 1 AND prev IS DISTINCT FROM struct_pack(a := name, b := email, c := home_country, d := segment)
  UNION ALL SELECT user_id, updated_at, 1, '+U', name, email, home_country, segment FROM c
    WHERE rn > 1 AND prev IS DISTINCT FROM struct_pack(a := name, b := email, c := home_country, d := segment))
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY updated_at, i) AS INTEGER) AS seq, op, name, email, home_country, segment FROM e
