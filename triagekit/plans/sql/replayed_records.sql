-- replayed_records: DuckDB statement of the same result, over the tables as views.
WITH r AS (
  SELECT *,
    row_number() OVER (PARTITION BY patient_id, admin_date, patient_gender, age_raw, wait_raw, flag_raw, dept_raw, satisfaction_raw ORDER BY stored_at NULLS LAST, doc_id) AS rn,
    count(*) OVER (PARTITION BY patient_id, admin_date, patient_gender, age_raw, wait_raw, flag_raw, dept_raw, satisfaction_raw) AS copies,
    max(stored_at) OVER (PARTITION BY patient_id, admin_date, patient_gender, age_raw, wait_raw, flag_raw, dept_raw, satisfaction_raw) AS last_stored_at
  FROM er_archive
)
SELECT patient_id, doc_id AS first_doc_id, stored_at AS first_stored_at, last_stored_at, copies
FROM r WHERE rn = 1 AND copies > 1
