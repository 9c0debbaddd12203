WITH tr AS (SELECT CAST(regexp_extract(line, '\[ckpt-trace\]\s+ckpt=(\d+)\s+op=(\S+)\s+task=(\d+)/(\d+)\s+phase=(\S+)\s+t=(\d+)(\s|$)', 1) AS BIGINT) AS ckpt,
  regexp_extract(line, '\[ckpt-trace\]\s+ckpt=(\d+)\s+op=(\S+)\s+task=(\d+)/(\d+)\s+phase=(\S+)\s+t=(\d+)(\s|$)', 2) AS op,
  regexp_extract(line, '\[ckpt-trace\]\s+ckpt=(\d+)\s+op=(\S+)\s+task=(\d+)/(\d+)\s+phase=(\S+)\s+t=(\d+)(\s|$)', 3) AS task,
  regexp_extract(line, '\[ckpt-trace\]\s+ckpt=(\d+)\s+op=(\S+)\s+task=(\d+)/(\d+)\s+phase=(\S+)\s+t=(\d+)(\s|$)', 5) AS phase,
  CAST(regexp_extract(line, '\[ckpt-trace\]\s+ckpt=(\d+)\s+op=(\S+)\s+task=(\d+)/(\d+)\s+phase=(\S+)\s+t=(\d+)(\s|$)', 6) AS BIGINT) AS t
  FROM trace_lines WHERE regexp_matches(line, '\[ckpt-trace\]\s+ckpt=(\d+)\s+op=(\S+)\s+task=(\d+)/(\d+)\s+phase=(\S+)\s+t=(\d+)(\s|$)')) SELECT ckpt, count(*) AS records, min(t) AS first_t, max(t) AS last_t, max(t) - min(t) AS total_ms FROM tr GROUP BY 1
