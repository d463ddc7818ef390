-- topic_subscribe: DuckDB statement of the same result, over the tables as views.
SELECT kafka_partition, kafka_offset, kafka_ts, value FROM er_messages
