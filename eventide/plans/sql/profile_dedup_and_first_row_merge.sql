WITH k AS (SELECT *, struct_pack(u := updated_at, e := coalesce(email, ''), s := coalesce(segment, ''),
  n := coalesce(name, ''), h := coalesce(home_country, '')) AS ord FROM accounts),
g AS (SELECT user_id, arg_max(struct_pack(s := segment, e := email), ord) AS l,
  arg_min(struct_pack(s := segment, e := email), ord) AS f,
  count(DISTINCT (updated_at, name, email, home_country, segment)) AS updates FROM k GROUP BY 1)
SELECT user_id, l.s AS last_segment, l.e AS last_email, f.s AS first_segment, f.e AS first_email, updates FROM g
