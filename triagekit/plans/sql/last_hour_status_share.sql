-- last_hour_status_share: DuckDB statement of the same result, over the tables as views.
WITH c AS (SELECT count(CASE WHEN lower(trim(flag_raw, ' ')) = 'true' THEN 1 END) AS a,
  count(CASE WHEN lower(trim(flag_raw, ' ')) = 'false' THEN 1 END) AS d FROM (SELECT * FROM er_archive WHERE stored_at >= (SELECT max(stored_at) FROM er_archive) - INTERVAL 1 HOUR))
SELECT 'Admitted' AS status, a AS count, CASE WHEN a + d > 0 THEN a / (a + d) END AS share FROM c
UNION ALL
SELECT 'Not Admitted / Discharged', d, CASE WHEN a + d > 0 THEN d / (a + d) END FROM c
