-- producer_retries: DuckDB statement of the same result, over the tables as views.
WITH m AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM er_messages)
SELECT c.kafka_partition, c.kafka_offset, c.kafka_ts, c.kafka_offset - 1 AS previous_offset, c.value
FROM m c JOIN m p ON p.kafka_partition = c.kafka_partition AND p.kafka_offset = c.kafka_offset - 1
WHERE c.value IS NOT DISTINCT FROM p.value
