-- closed_hour_corrections: DuckDB statement of the same result, over the tables as views.
WITH counts AS (
  SELECT file_no, date_trunc('hour', stored_at) AS window_start, count(*) AS late_rows, max(stored_at) AS latest
  FROM er_landings WHERE stored_at IS NOT NULL GROUP BY ALL
),
files AS (
  SELECT file_no, max(max(latest)) OVER (ORDER BY file_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM counts GROUP BY file_no
),
running AS (
  SELECT *, CAST(coalesce(sum(late_rows) OVER (PARTITION BY window_start ORDER BY file_no
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS arrivals_before FROM counts
)
SELECT file_no, window_start, late_rows, arrivals_before, arrivals_before + late_rows AS arrivals
FROM running JOIN files USING (file_no) WHERE window_start + INTERVAL 1 HOUR <= seen - INTERVAL 10 MINUTE
