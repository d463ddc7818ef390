-- return_visits: DuckDB statement of the same result, over the tables as views.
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
paired AS (
  SELECT *, lead(doc_id) OVER seen AS return_doc_id, lead(stored_at) OVER seen AS returned_at, lead(status) OVER seen AS return_status
  FROM visits WHERE patient NOT IN ('', 'PT000000000')
  WINDOW seen AS (PARTITION BY patient ORDER BY stored_at, doc_id)
)
SELECT doc_id, patient AS patient_id, department, stored_at AS discharged_at, return_doc_id, returned_at, return_status
FROM paired WHERE status = 'discharged' AND returned_at <= stored_at + INTERVAL 72 HOUR
