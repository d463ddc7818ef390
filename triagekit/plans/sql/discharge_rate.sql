-- discharge_rate: DuckDB statement of the same result, over the tables as views.
SELECT count(*) AS total_arrivals,
  count(CASE WHEN lower(trim(flag_raw, ' ')) = 'false' THEN 1 END) AS discharged,
  coalesce(count(CASE WHEN lower(trim(flag_raw, ' ')) = 'false' THEN 1 END) / nullif(count(*), 0), 0.0) AS discharge_rate
FROM (SELECT * FROM er_archive WHERE stored_at >= (SELECT max(stored_at) FROM er_archive) - INTERVAL 1 HOUR)
