-- archive_scan: DuckDB statement of the same result, over the tables as views.
SELECT patient_id, admin_date, patient_gender, age_raw, wait_raw, flag_raw, dept_raw, satisfaction_raw, stored_at FROM er_archive
