-- arrival_frequency_by_hour_of_day: DuckDB statement of the same result, over the tables as views.
WITH r AS (
  SELECT CAST(floor(epoch_us(stored_at) / 3600000000) % 24 AS INTEGER) AS h, CAST(DATE '1970-01-01' + CAST(floor(epoch_us(stored_at) / 86400000000) AS INTEGER) AS DATE) AS d
  FROM er_archive WHERE stored_at IS NOT NULL
), days AS (SELECT count(DISTINCT d) AS n FROM r),
hours AS (SELECT CAST(range AS INTEGER) AS hour_of_day FROM range(24)),
counts AS (SELECT h, count(*) AS n FROM r GROUP BY h)
SELECT hours.hour_of_day, coalesce(counts.n, 0) AS arrivals, (SELECT n FROM days) AS days,
  CASE WHEN (SELECT n FROM days) > 0 THEN coalesce(counts.n, 0) / (SELECT n FROM days) ELSE 0.0 END AS mean_per_day
FROM hours LEFT JOIN counts ON counts.h = hours.hour_of_day
