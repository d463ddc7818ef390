-- department_hourly_trend: DuckDB statement of the same result, over the tables as views.
SELECT to_timestamp(floor(epoch_us(stored_at) / 3600000000) * 3600) AS window_start, coalesce(nullif(trim(dept_raw, (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))), ''), 'Unknown') AS department, count(*) AS arrivals
FROM er_archive WHERE stored_at IS NOT NULL GROUP BY 1, 2
