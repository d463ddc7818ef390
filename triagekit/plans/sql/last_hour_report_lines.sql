-- last_hour_report_lines: DuckDB statement of the same result, over the tables as views.
WITH r AS (
SELECT
  count(*) AS total_arrivals,
  count(CASE WHEN lower(trim(flag_raw, ' ')) = 'true' THEN 1 END) AS admitted,
  count(CASE WHEN lower(trim(flag_raw, ' ')) = 'false' THEN 1 END) AS discharged,
  coalesce(avg(coalesce(CASE WHEN isfinite(TRY_CAST(regexp_extract(wait_raw, '^[\x00-\x20]*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?[\x00-\x20]*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(wait_raw, '^[\x00-\x20]*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?[\x00-\x20]*$', 1) AS DOUBLE) END, 0.0)), 0.0) AS avg_wait,
  coalesce(avg(coalesce(CASE WHEN isfinite(TRY_CAST(regexp_extract(age_raw, '^[\x00-\x20]*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?[\x00-\x20]*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(age_raw, '^[\x00-\x20]*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?[\x00-\x20]*$', 1) AS DOUBLE) END, 0.0)), 0.0) AS avg_age,
  count(CASE WHEN trim(coalesce(dept_raw, 'Unknown'), ' ') = 'Orthopedics' THEN 1 END) AS orthopedics,
  count(CASE WHEN trim(coalesce(dept_raw, 'Unknown'), ' ') = 'Cardiology' THEN 1 END) AS cardiology,
  count(CASE WHEN trim(coalesce(dept_raw, 'Unknown'), ' ') = 'Neurology' THEN 1 END) AS neurology,
  count(CASE WHEN trim(coalesce(dept_raw, 'Unknown'), ' ') = 'Psychiatry' THEN 1 END) AS psychiatry
FROM (SELECT * FROM er_archive WHERE stored_at >= (SELECT max(stored_at) FROM er_archive) - INTERVAL 1 HOUR))
SELECT CAST(position AS INTEGER) AS position, label, value FROM (
SELECT 1 AS position, 'Total arrivals (last hour)' AS label, CAST(total_arrivals AS VARCHAR) AS value FROM r WHERE total_arrivals > 0
UNION ALL
SELECT 2 AS position, 'Discharged patients' AS label, CAST(discharged AS VARCHAR) AS value FROM r WHERE total_arrivals > 0
UNION ALL
SELECT 3 AS position, 'Admitted patients' AS label, CAST(admitted AS VARCHAR) AS value FROM r WHERE total_arrivals > 0
UNION ALL
SELECT 4 AS position, 'Average wait time' AS label, printf('%.2f', avg_wait) || ' minutes' AS value FROM r WHERE total_arrivals > 0
UNION ALL
SELECT 5 AS position, 'Average patient age' AS label, printf('%.2f', avg_age) || ' years' AS value FROM r WHERE total_arrivals > 0
UNION ALL
SELECT 6 AS position, 'Orthopedics' AS label, CAST(orthopedics AS VARCHAR) AS value FROM r WHERE total_arrivals > 0
UNION ALL
SELECT 7 AS position, 'Cardiology' AS label, CAST(cardiology AS VARCHAR) AS value FROM r WHERE total_arrivals > 0
UNION ALL
SELECT 8 AS position, 'Neurology' AS label, CAST(neurology AS VARCHAR) AS value FROM r WHERE total_arrivals > 0
UNION ALL
SELECT 9 AS position, 'Psychiatry' AS label, CAST(psychiatry AS VARCHAR) AS value FROM r WHERE total_arrivals > 0
UNION ALL
SELECT 1, 'No patient records found for the last hour.', NULL FROM r WHERE total_arrivals = 0
)
