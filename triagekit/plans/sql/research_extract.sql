-- research_extract: DuckDB statement of the same result, over the tables as views.
WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)
    ||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)
    ||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS blanks),
cleaned AS (
  SELECT *, upper(trim(patient_id, blanks)) AS patient, coalesce(nullif(trim(dept_raw, blanks), ''), 'Unknown') AS department,
    CASE lower(trim(flag_raw, blanks)) WHEN 'true' THEN 'admitted' WHEN 'false' THEN 'discharged' END AS status,
    row_number() OVER (PARTITION BY patient_id, admin_date, patient_gender, age_raw, wait_raw, flag_raw, dept_raw, satisfaction_raw
                       ORDER BY stored_at, doc_id) AS copy_no
  FROM er_archive, ws WHERE stored_at IS NOT NULL
),
visits AS (SELECT * FROM cleaned WHERE copy_no = 1),
numbers AS (SELECT *, TRY_CAST(regexp_extract(age_raw, '^[\x00-\x20]*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?[\x00-\x20]*$', 1) AS DOUBLE) AS a, TRY_CAST(regexp_extract(wait_raw, '^[\x00-\x20]*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?[\x00-\x20]*$', 1) AS DOUBLE) AS w FROM visits),
traits AS (
  SELECT nullif(nullif(patient, ''), 'PT000000000') AS patient, CAST(date_trunc('week', stored_at) AS DATE) AS week_start,
    CASE WHEN isfinite(a) AND a >= 0 THEN CAST(least(floor(a / 10) * 10, 90) AS INTEGER) END AS age_band,
    nullif(trim(patient_gender, blanks), '') AS gender, department, status, CASE WHEN isfinite(w) THEN w END AS wait_time
  FROM numbers
)
SELECT t.week_start, t.age_band, t.gender, t.department, t.status, t.wait_time
FROM traits t JOIN (
  SELECT week_start, age_band, gender, department FROM traits GROUP BY ALL HAVING count(DISTINCT patient) >= 5
) s ON t.week_start = s.week_start AND t.age_band IS NOT DISTINCT FROM s.age_band
  AND t.gender IS NOT DISTINCT FROM s.gender AND t.department = s.department
