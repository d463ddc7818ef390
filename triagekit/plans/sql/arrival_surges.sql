-- arrival_surges: DuckDB statement of the same result, over the tables as views.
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
counts AS (
  SELECT date_trunc('hour', stored_at) AS window_start, department, count(*) AS arrivals FROM visits GROUP BY ALL
),
judged AS (
  SELECT c.window_start, c.department, c.arrivals, coalesce(sum(b.arrivals), 0) / 7.0 AS usual
  FROM counts c LEFT JOIN counts b ON b.department = c.department
    AND b.window_start IN (c.window_start - INTERVAL 24 HOUR, c.window_start - INTERVAL 48 HOUR, c.window_start - INTERVAL 72 HOUR,
      c.window_start - INTERVAL 96 HOUR, c.window_start - INTERVAL 120 HOUR, c.window_start - INTERVAL 144 HOUR, c.window_start - INTERVAL 168 HOUR)
  GROUP BY ALL
)
SELECT window_start, department, arrivals, usual FROM judged
WHERE arrivals - usual > 3 * sqrt(greatest(usual, 1.0))
  AND window_start >= (SELECT min(window_start) FROM counts) + INTERVAL 168 HOUR
