-- archive_append: DuckDB statement of the same result, over the tables as views.
SELECT doc_id, patient_id, admin_date, patient_gender, age_raw, wait_raw, flag_raw, dept_raw, satisfaction_raw, stored_at,
  CASE WHEN stored_at IS NOT NULL THEN CAST(DATE '1970-01-01' + CAST(floor(epoch_us(stored_at) / 86400000000) AS INTEGER) AS DATE) END AS stored_date
FROM er_archive
