-- live_department_table: DuckDB statement of the same result, over the tables as views.
WITH latest AS (
  SELECT max(taken_at) AS taken_at FROM counter_dump WHERE taken_at <= (SELECT max(taken_at) FROM counter_dump)
), depts AS (
  SELECT field, max(value) AS value FROM counter_dump
  WHERE taken_at = (SELECT taken_at FROM latest) AND counter_name = 'department_counts'
  GROUP BY field
), targets(position, department) AS (VALUES (1, 'Orthopedics'), (2, 'Cardiology'), (3, 'Neurology'), (4, 'Psychiatry'))
SELECT CAST(t.position AS INTEGER) AS position, t.department, coalesce(TRY_CAST(trunc(CASE WHEN isfinite(TRY_CAST(regexp_extract(d.value, '^[\x00-\x20]*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?[\x00-\x20]*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(d.value, '^[\x00-\x20]*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?[\x00-\x20]*$', 1) AS DOUBLE) END) AS BIGINT), 0) AS patients
FROM targets t LEFT JOIN depts d ON d.field = t.department
