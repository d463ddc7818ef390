-- data_quality_profile: DuckDB statement of the same result, over the tables as views.
SELECT 'patient_id' AS field, count(*) AS rows, count(CASE WHEN patient_id IS NULL THEN 1 END) AS null_rows,
  count(CASE WHEN patient_id IS NOT NULL AND trim(patient_id, (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) = '' THEN 1 END) AS blank_rows,
  CAST(NULL AS BIGINT) AS bad_rows
FROM er_archive
UNION ALL
SELECT 'admin_date' AS field, count(*) AS rows, count(CASE WHEN admin_date IS NULL THEN 1 END) AS null_rows,
  count(CASE WHEN admin_date IS NOT NULL AND trim(admin_date, (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) = '' THEN 1 END) AS blank_rows,
  CAST(NULL AS BIGINT) AS bad_rows
FROM er_archive
UNION ALL
SELECT 'age_raw' AS field, count(*) AS rows, count(CASE WHEN age_raw IS NULL THEN 1 END) AS null_rows,
  count(CASE WHEN age_raw IS NOT NULL AND trim(age_raw, (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) = '' THEN 1 END) AS blank_rows,
  count(CASE WHEN age_raw IS NOT NULL AND trim(age_raw, (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) <> '' AND (CASE WHEN isfinite(TRY_CAST(regexp_extract(age_raw, '^[\x00-\x20]*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?[\x00-\x20]*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(age_raw, '^[\x00-\x20]*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?[\x00-\x20]*$', 1) AS DOUBLE) END) IS NULL THEN 1 END) AS bad_rows
FROM er_archive
UNION ALL
SELECT 'wait_raw' AS field, count(*) AS rows, count(CASE WHEN wait_raw IS NULL THEN 1 END) AS null_rows,
  count(CASE WHEN wait_raw IS NOT NULL AND trim(wait_raw, (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) = '' THEN 1 END) AS blank_rows,
  count(CASE WHEN wait_raw IS NOT NULL AND trim(wait_raw, (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) <> '' AND (CASE WHEN isfinite(TRY_CAST(regexp_extract(wait_raw, '^[\x00-\x20]*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?[\x00-\x20]*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(wait_raw, '^[\x00-\x20]*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?[\x00-\x20]*$', 1) AS DOUBLE) END) IS NULL THEN 1 END) AS bad_rows
FROM er_archive
UNION ALL
SELECT 'flag_raw' AS field, count(*) AS rows, count(CASE WHEN flag_raw IS NULL THEN 1 END) AS null_rows,
  count(CASE WHEN flag_raw IS NOT NULL AND trim(flag_raw, (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) = '' THEN 1 END) AS blank_rows,
  count(CASE WHEN flag_raw IS NOT NULL AND trim(flag_raw, (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) <> '' AND lower(trim(flag_raw, (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)))) NOT IN ('true', 'false') THEN 1 END) AS bad_rows
FROM er_archive
UNION ALL
SELECT 'dept_raw' AS field, count(*) AS rows, count(CASE WHEN dept_raw IS NULL THEN 1 END) AS null_rows,
  count(CASE WHEN dept_raw IS NOT NULL AND trim(dept_raw, (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) = '' THEN 1 END) AS blank_rows,
  CAST(NULL AS BIGINT) AS bad_rows
FROM er_archive
