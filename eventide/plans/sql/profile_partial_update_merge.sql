SELECT user_id, max(updated_at) AS updated_at, arg_max(name, updated_at) FILTER (WHERE name IS NOT NULL) AS name, arg_max(email, updated_at) FILTER (WHERE email IS NOT NULL) AS email, arg_max(home_country, updated_at) FILTER (WHERE home_country IS NOT NULL) AS home_country, arg_max(segment, updated_at) FILTER (WHERE segment IS NOT NULL) AS segment FROM accounts GROUP BY 1
