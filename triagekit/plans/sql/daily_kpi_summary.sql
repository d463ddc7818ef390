-- daily_kpi_summary: DuckDB statement of the same result, over the tables as views.
SELECT CAST(DATE '1970-01-01' + CAST(floor(epoch_us(stored_at) / 86400000000) AS INTEGER) AS DATE) AS stored_date,
  count(*) AS total_arrivals,
  count(CASE WHEN lower(trim(flag_raw, ' ')) = 'true' THEN 1 END) AS admitted,
  count(CASE WHEN lower(trim(flag_raw, ' ')) = 'false' THEN 1 END) AS discharged,
  coalesce(avg(coalesce(CASE WHEN isfinite(TRY_CAST(regexp_extract(wait_raw, '^[\x00-\x20]*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?[\x00-\x20]*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(wait_raw, '^[\x00-\x20]*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?[\x00-\x20]*$', 1) AS DOUBLE) END, 0.0)), 0.0) AS avg_wait,
  coalesce(avg(coalesce(CASE WHEN isfinite(TRY_CAST(regexp_extract(age_raw, '^[\x00-\x20]*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?[\x00-\x20]*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(age_raw, '^[\x00-\x20]*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?[\x00-\x20]*$', 1) AS DOUBLE) END, 0.0)), 0.0) AS avg_age,
  count(CASE WHEN trim(coalesce(dept_raw, 'Unknown'), ' ') = 'Orthopedics' THEN 1 END) AS orthopedics,
  count(CASE WHEN trim(coalesce(dept_raw, 'Unknown'), ' ') = 'Cardiology' THEN 1 END) AS cardiology,
  count(CASE WHEN trim(coalesce(dept_raw, 'Unknown'), ' ') = 'Neurology' THEN 1 END) AS neurology,
  count(CASE WHEN trim(coalesce(dept_raw, 'Unknown'), ' ') = 'Psychiatry' THEN 1 END) AS psychiatry
FROM er_archive WHERE stored_at IS NOT NULL GROUP BY 1
