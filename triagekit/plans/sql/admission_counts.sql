-- admission_counts: DuckDB statement of the same result, over the tables as views.
SELECT count(CASE WHEN lower(trim(flag_raw, ' ')) = 'true' THEN 1 END) AS admitted,
  count(CASE WHEN lower(trim(flag_raw, ' ')) = 'false' THEN 1 END) AS discharged
FROM (SELECT * FROM er_archive WHERE stored_at >= (SELECT max(stored_at) FROM er_archive) - INTERVAL 1 HOUR)
