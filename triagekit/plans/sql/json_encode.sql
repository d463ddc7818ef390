-- json_encode: DuckDB statement of the same result, over the tables as views.
SELECT doc_id, json_object('Patient Id', patient_id, 'Patient Admin Date', admin_date, 'Patient Gender', patient_gender, 'Patient Age', age_raw, 'Patient Waittime', wait_raw, 'Patient Admission Flag', flag_raw, 'Department Referral', dept_raw, 'Patient Satisfaction Score', satisfaction_raw)::VARCHAR AS value FROM er_archive
