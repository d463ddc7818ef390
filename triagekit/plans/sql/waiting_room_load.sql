-- waiting_room_load: DuckDB statement of the same result, over the tables as views.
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
numbers AS (SELECT stored_at, TRY_CAST(regexp_extract(wait_raw, '^[\x00-\x20]*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?[\x00-\x20]*$', 1) AS DOUBLE) AS wait FROM visits),
spans AS (
  SELECT epoch_us(stored_at) AS b, epoch_us(stored_at) + CAST(round(wait * 60000000) AS BIGINT) AS e
  FROM numbers WHERE wait > 0 AND wait <= 1440
),
cut AS (
  SELECT h, greatest(b, h) AS b, least(e, h + 3600000000) AS e
  FROM (SELECT b, e, unnest(range(b - b % 3600000000, e, 3600000000)) AS h FROM spans WHERE e > b)
),
moments AS (
  SELECT h, moment, sum(step) AS step
  FROM (SELECT h, b AS moment, 1 AS step FROM cut UNION ALL SELECT h, e, -1 FROM cut) GROUP BY ALL
),
waiting AS (SELECT h, moment, sum(step) OVER (PARTITION BY h ORDER BY moment) AS n FROM moments),
ranked AS (SELECT *, row_number() OVER (PARTITION BY h ORDER BY n DESC, moment) AS place FROM waiting)
SELECT make_timestamptz(r.h) AS window_start, CAST(r.n AS BIGINT) AS peak_waiting, make_timestamptz(r.moment) AS peak_at,
  s.waited / 3600000000.0 AS mean_waiting
FROM ranked r JOIN (SELECT h, sum(e - b) AS waited FROM cut GROUP BY h) s ON s.h = r.h WHERE r.place = 1
