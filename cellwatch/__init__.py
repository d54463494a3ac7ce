"""cellwatch: mobile-network telemetry analytics on Spark.

Readings of signal strength, call drops, transfer speed and complaints arrive
as JSON messages. cellwatch decodes them into a bronze table, cleans them
into silver with declarative quality rules, keeps a star schema and gold
aggregates current, flags anomalies, pushes rows to dashboards from the
executors and trains a complaint-type classifier.

Every transform is a ``DataFrame -> DataFrame`` function that works the same
on a batch and on a Structured Streaming DataFrame; I/O stays at the edges
(``sources``, ``sinks``, ``streaming``) and ``plans`` wires them into jobs.
"""

__version__ = "0.1.0"
