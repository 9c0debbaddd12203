WITH tr AS (SELECT CAST(regexp_extract(line, '\[ckpt-trace\]\s+ckpt=(\d+)\s+op=(\S+)\s+task=(\d+)/(\d+)\s+phase=(\S+)\s+t=(\d+)(\s|$)', 1) AS BIGINT) AS ckpt,
  regexp_extract(line, '\[ckpt-trace\]\s+ckpt=(\d+)\s+op=(\S+)\s+task=(\d+)/(\d+)\s+phase=(\S+)\s+t=(\d+)(\s|$)', 2) AS op,
  regexp_extract(line, '\[ckpt-trace\]\s+ckpt=(\d+)\s+op=(\S+)\s+task=(\d+)/(\d+)\s+phase=(\S+)\s+t=(\d+)(\s|$)', 3) AS task,
  regexp_extract(line, '\[ckpt-trace\]\s+ckpt=(\d+)\s+op=(\S+)\s+task=(\d+)/(\d+)\s+phase=(\S+)\s+t=(\d+)(\s|$)', 5) AS phase,
  CAST(regexp_extract(line, '\[ckpt-trace\]\s+ckpt=(\d+)\s+op=(\S+)\s+task=(\d+)/(\d+)\s+phase=(\S+)\s+t=(\d+)(\s|$)', 6) AS BIGINT) AS t
  FROM trace_lines WHERE regexp_matches(line, '\[ckpt-trace\]\s+ckpt=(\d+)\s+op=(\S+)\s+task=(\d+)/(\d+)\s+phase=(\S+)\s+t=(\d+)(\s|$)')), p AS (SELECT ckpt, op, task, min(t) FILTER (WHERE phase = 'SNAPSHOT_START') AS s, max(t) FILTER (WHERE phase = 'SNAPSHOT_END') AS e FROM tr GROUP BY 1, 2, 3)
SELECT op, count(*) AS pairs, avg(e - s) AS avg_snapshot_ms, max(e - s) AS max_snapshot_ms FROM p WHERE s IS NOT NULL AND e IS NOT NULL GROUP BY 1
