-- last_hour_publish: DuckDB statement of the same result, over the tables as views.
WITH report AS (
SELECT *, total_arrivals > 0 AS has_data FROM (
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
),
rows AS (
  UNPIVOT (SELECT CAST(total_arrivals AS DOUBLE) AS total_arrivals, CAST(admitted AS DOUBLE) AS admitted, CAST(discharged AS DOUBLE) AS discharged,
    avg_wait, avg_age, CAST(orthopedics AS DOUBLE) AS orthopedics, CAST(cardiology AS DOUBLE) AS cardiology,
    CAST(neurology AS DOUBLE) AS neurology, CAST(psychiatry AS DOUBLE) AS psychiatry FROM report)
  ON COLUMNS(*) INTO NAME name VALUE value
)
SELECT name, value, (SELECT max(stored_at) FROM er_archive) AS as_of FROM rows
