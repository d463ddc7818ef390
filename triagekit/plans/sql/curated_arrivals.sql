-- curated_arrivals: DuckDB statement of the same result, over the tables as views.
WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)
    ||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)
    ||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS blanks),
ordered AS (
  SELECT *, trim(admin_date, blanks) AS t, TRY_CAST(regexp_extract(age_raw, '^[\x00-\x20]*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?[\x00-\x20]*$', 1) AS DOUBLE) AS a, TRY_CAST(regexp_extract(wait_raw, '^[\x00-\x20]*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?[\x00-\x20]*$', 1) AS DOUBLE) AS w, TRY_CAST(regexp_extract(satisfaction_raw, '^[\x00-\x20]*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?[\x00-\x20]*$', 1) AS DOUBLE) AS s,
    row_number() OVER (same ORDER BY stored_at NULLS LAST, doc_id) AS copy_no, count(*) OVER same AS copies
  FROM er_archive, ws
  WINDOW same AS (PARTITION BY patient_id, admin_date, patient_gender, age_raw, wait_raw, flag_raw, dept_raw, satisfaction_raw)
)
SELECT doc_id, nullif(trim(patient_id, blanks), '') AS patient_id, nullif(trim(patient_gender, blanks), '') AS patient_gender,
  CAST(CASE
    WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(t, '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(t, '%Y-%m-%dT%H:%M:%S')
    WHEN regexp_full_match(t, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}') THEN try_strptime(t, '%d/%m/%Y %H:%M')
  END AS TIMESTAMPTZ) AS admitted_at,
  CASE WHEN isfinite(a) THEN a END AS age, CASE WHEN isfinite(w) THEN w END AS wait_time,
  CASE lower(trim(flag_raw, blanks)) WHEN 'true' THEN 'admitted' WHEN 'false' THEN 'discharged' END AS status,
  coalesce(nullif(trim(dept_raw, blanks), ''), 'Unknown') AS department, CASE WHEN isfinite(s) THEN s END AS satisfaction, stored_at, copies
FROM ordered WHERE copy_no = 1
