-- invalid_numeric_rows: DuckDB statement of the same result, over the tables as views.
SELECT doc_id, patient_id, age_raw, wait_raw FROM er_archive
WHERE NOT ((CASE WHEN age_raw IS NULL OR age_raw = '' THEN 0.0 ELSE CASE WHEN isfinite(TRY_CAST(regexp_extract(age_raw, '^[\x00-\x20]*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?[\x00-\x20]*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(age_raw, '^[\x00-\x20]*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?[\x00-\x20]*$', 1) AS DOUBLE) END END) IS NOT NULL AND (CASE WHEN wait_raw IS NULL OR wait_raw = '' THEN 0.0 ELSE CASE WHEN isfinite(TRY_CAST(regexp_extract(wait_raw, '^[\x00-\x20]*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?[\x00-\x20]*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(wait_raw, '^[\x00-\x20]*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?[\x00-\x20]*$', 1) AS DOUBLE) END END) IS NOT NULL)
