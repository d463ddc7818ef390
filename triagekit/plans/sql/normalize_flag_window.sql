-- normalize_flag_window: DuckDB statement of the same result, over the tables as views.
SELECT doc_id, lower(trim(flag_raw, ' ')) AS admission_flag,
  CASE lower(trim(flag_raw, ' ')) WHEN 'true' THEN 'admitted' WHEN 'false' THEN 'discharged' END AS status
FROM er_archive
