"""Jobs: each function takes a session and a folder of tables and returns a DataFrame.

The folder holds one Parquet table per name (``bronze_readings.parquet``,
``telemetry_messages.parquet`` ...). Jobs that write (streams, exports,
run logs) use a fresh folder under the session's ``spark.checkpoint.dir``.
Many modules also hold DuckDB SQL stating what a job returns; the test
suite compares the two.
"""
