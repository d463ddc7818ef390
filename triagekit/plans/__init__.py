"""Jobs: functions of (SparkSession, data folder) returning a DataFrame.

``reports`` reads the archive in batch, ``dashboard`` reads the counter store,
``streams`` covers CSV intake, the topic, the archive writer and the streaming
counters and trends. ``reference_sql`` gives a DuckDB statement of the same
result for the jobs whose output is fixed by their input.
"""
