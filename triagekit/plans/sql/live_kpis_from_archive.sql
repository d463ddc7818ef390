-- live_kpis_from_archive: DuckDB statement of the same result, over the tables as views.
SELECT count(*) AS total_patients,
  count(CASE WHEN lower(trim(coalesce(flag_raw, ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)))) = 'true' THEN 1 END) AS admitted_count,
  count(CASE WHEN lower(trim(coalesce(flag_raw, ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)))) = 'false' THEN 1 END) AS discharged_count,
  coalesce(sum(CASE WHEN ((CASE WHEN age_raw IS NULL OR age_raw = '' THEN 0.0 ELSE CASE WHEN isfinite(TRY_CAST(regexp_extract(age_raw, '^[\x00-\x20]*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?[\x00-\x20]*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(age_raw, '^[\x00-\x20]*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?[\x00-\x20]*$', 1) AS DOUBLE) END END) IS NOT NULL AND (CASE WHEN wait_raw IS NULL OR wait_raw = '' THEN 0.0 ELSE CASE WHEN isfinite(TRY_CAST(regexp_extract(wait_raw, '^[\x00-\x20]*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?[\x00-\x20]*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(wait_raw, '^[\x00-\x20]*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?[\x00-\x20]*$', 1) AS DOUBLE) END END) IS NOT NULL) THEN CASE WHEN wait_raw IS NULL OR wait_raw = '' THEN 0.0 ELSE CASE WHEN isfinite(TRY_CAST(regexp_extract(wait_raw, '^[\x00-\x20]*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?[\x00-\x20]*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(wait_raw, '^[\x00-\x20]*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?[\x00-\x20]*$', 1) AS DOUBLE) END END ELSE 0.0 END) / nullif(count(*), 0), 0.0) AS avg_wait,
  coalesce(sum(CASE WHEN ((CASE WHEN age_raw IS NULL OR age_raw = '' THEN 0.0 ELSE CASE WHEN isfinite(TRY_CAST(regexp_extract(age_raw, '^[\x00-\x20]*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?[\x00-\x20]*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(age_raw, '^[\x00-\x20]*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?[\x00-\x20]*$', 1) AS DOUBLE) END END) IS NOT NULL AND (CASE WHEN wait_raw IS NULL OR wait_raw = '' THEN 0.0 ELSE CASE WHEN isfinite(TRY_CAST(regexp_extract(wait_raw, '^[\x00-\x20]*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?[\x00-\x20]*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(wait_raw, '^[\x00-\x20]*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?[\x00-\x20]*$', 1) AS DOUBLE) END END) IS NOT NULL) THEN CASE WHEN age_raw IS NULL OR age_raw = '' THEN 0.0 ELSE CASE WHEN isfinite(TRY_CAST(regexp_extract(age_raw, '^[\x00-\x20]*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?[\x00-\x20]*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(age_raw, '^[\x00-\x20]*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?[\x00-\x20]*$', 1) AS DOUBLE) END END ELSE 0.0 END) / nullif(count(*), 0), 0.0) AS avg_age
FROM er_archive
