-- counter_kpi_history: DuckDB statement of the same result, over the tables as views.
WITH wide AS (
  SELECT taken_at,
    max(CASE WHEN counter_name = 'total_patients' AND field IS NULL THEN value END) AS total_patients,
    max(CASE WHEN counter_name = 'admitted_count' AND field IS NULL THEN value END) AS admitted_count,
    max(CASE WHEN counter_name = 'discharged_count' AND field IS NULL THEN value END) AS discharged_count,
    max(CASE WHEN counter_name = 'total_age' AND field IS NULL THEN value END) AS total_age,
    max(CASE WHEN counter_name = 'total_wait' AND field IS NULL THEN value END) AS total_wait
  FROM counter_dump GROUP BY taken_at
), snap AS (
  SELECT taken_at, coalesce(TRY_CAST(trunc(CASE WHEN isfinite(TRY_CAST(regexp_extract(total_patients, '^[\x00-\x20]*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?[\x00-\x20]*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(total_patients, '^[\x00-\x20]*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?[\x00-\x20]*$', 1) AS DOUBLE) END) AS BIGINT), 0) AS total_patients, coalesce(TRY_CAST(trunc(CASE WHEN isfinite(TRY_CAST(regexp_extract(admitted_count, '^[\x00-\x20]*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?[\x00-\x20]*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(admitted_count, '^[\x00-\x20]*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?[\x00-\x20]*$', 1) AS DOUBLE) END) AS BIGINT), 0) AS admitted_count,
    coalesce(TRY_CAST(trunc(CASE WHEN isfinite(TRY_CAST(regexp_extract(discharged_count, '^[\x00-\x20]*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?[\x00-\x20]*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(discharged_count, '^[\x00-\x20]*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?[\x00-\x20]*$', 1) AS DOUBLE) END) AS BIGINT), 0) AS discharged_count, coalesce(CASE WHEN isfinite(TRY_CAST(regexp_extract(total_age, '^[\x00-\x20]*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?[\x00-\x20]*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(total_age, '^[\x00-\x20]*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?[\x00-\x20]*$', 1) AS DOUBLE) END, 0.0) AS total_age, coalesce(CASE WHEN isfinite(TRY_CAST(regexp_extract(total_wait, '^[\x00-\x20]*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?[\x00-\x20]*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(total_wait, '^[\x00-\x20]*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?[\x00-\x20]*$', 1) AS DOUBLE) END, 0.0) AS total_wait
  FROM wide
)
SELECT taken_at, total_patients, admitted_count, discharged_count,
  CASE WHEN total_patients > 0 THEN total_wait / total_patients ELSE 0.0 END AS avg_wait,
  CASE WHEN total_patients > 0 THEN total_age / total_patients ELSE 0.0 END AS avg_age
FROM snap
