-- numeric_or_zero: DuckDB statement of the same result, over the tables as views.
SELECT doc_id,
  coalesce(CASE WHEN isfinite(TRY_CAST(regexp_extract(age_raw, '^[\x00-\x20]*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?[\x00-\x20]*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(age_raw, '^[\x00-\x20]*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?[\x00-\x20]*$', 1) AS DOUBLE) END, 0.0) AS age,
  coalesce(CASE WHEN isfinite(TRY_CAST(regexp_extract(wait_raw, '^[\x00-\x20]*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?[\x00-\x20]*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(wait_raw, '^[\x00-\x20]*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?[\x00-\x20]*$', 1) AS DOUBLE) END, 0.0) AS wait_time
FROM er_archive
