-- counter_reconciliation: DuckDB statement of the same result, over the tables as views.
WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)
    ||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)
    ||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS blanks),
read AS (
  SELECT stored_at, coalesce(nullif(trim(dept_raw, blanks), ''), 'Unknown') AS department, lower(trim(flag_raw, blanks)) AS flag,
    CASE WHEN age_raw IS NULL OR age_raw = '' THEN 0.0 ELSE TRY_CAST(regexp_extract(age_raw, '^[\x00-\x20]*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?[\x00-\x20]*$', 1) AS DOUBLE) END AS a,
    CASE WHEN wait_raw IS NULL OR wait_raw = '' THEN 0.0 ELSE TRY_CAST(regexp_extract(wait_raw, '^[\x00-\x20]*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?[\x00-\x20]*$', 1) AS DOUBLE) END AS w
  FROM er_archive, ws WHERE stored_at IS NOT NULL
),
parts AS (
  SELECT stored_at, department, flag, CASE WHEN isfinite(a) AND isfinite(w) THEN a ELSE 0.0 END AS a,
    CASE WHEN isfinite(a) AND isfinite(w) THEN w ELSE 0.0 END AS w FROM read
),
events AS (
  SELECT stored_at AS t, 'total_patients' AS c, NULL AS f, 1.0 AS x FROM parts
  UNION ALL SELECT stored_at, 'admitted_count', NULL, 1.0 FROM parts WHERE flag = 'true'
  UNION ALL SELECT stored_at, 'discharged_count', NULL, 1.0 FROM parts WHERE flag = 'false'
  UNION ALL SELECT stored_at, 'total_age', NULL, a FROM parts
  UNION ALL SELECT stored_at, 'total_wait', NULL, w FROM parts
  UNION ALL SELECT stored_at, 'department_counts', department, 1.0 FROM parts
),
running AS (SELECT t, c, coalesce(f, '') AS f, f IS NULL AS scalar, sum(x) OVER (PARTITION BY c, f ORDER BY t) AS total FROM events),
asked AS (
  SELECT *, coalesce(field, '') AS f, field IS NULL AS scalar, TRY_CAST(regexp_extract(value, '^[\x00-\x20]*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?[\x00-\x20]*$', 1) AS DOUBLE) AS n FROM counter_dump
  WHERE (counter_name IN ('total_patients', 'admitted_count', 'discharged_count', 'total_age', 'total_wait') AND field IS NULL)
    OR (counter_name = 'department_counts' AND field IS NOT NULL)
)
SELECT a.taken_at, a.counter_name, a.field, CASE WHEN isfinite(a.n) THEN a.n END AS stored_value, coalesce(r.total, 0.0) AS archive_value,
  CASE WHEN isfinite(a.n) THEN a.n END - coalesce(r.total, 0.0) AS drift
FROM asked a ASOF LEFT JOIN (SELECT t, c, f, scalar, max(total) AS total FROM running GROUP BY ALL) r
  ON r.c = a.counter_name AND r.f = a.f AND r.scalar = a.scalar AND r.t <= a.taken_at
