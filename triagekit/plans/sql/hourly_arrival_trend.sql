-- hourly_arrival_trend: DuckDB statement of the same result, over the tables as views.
SELECT to_timestamp(floor(epoch_us(stored_at) / 3600000000) * 3600) AS window_start, to_timestamp(floor(epoch_us(stored_at) / 3600000000) * 3600) + INTERVAL 1 HOUR AS window_end, count(*) AS arrivals
FROM er_archive WHERE stored_at IS NOT NULL GROUP BY 1
