"""fleetlens: machine-telemetry analytics on Spark.

Readings of CPU, memory, disk and network use flow through three layers:

* bronze: readings as delivered (``raw_server_metrics``), appended by the ingest job;
* silver: validated and enriched readings (``validated_server_metrics``);
* gold: hourly, daily-health and per-location rollups.

Reports for the dashboard, data-quality checks, time-series alerts and a few learned
models are built on those layers. Every operator is a DataFrame-to-DataFrame function,
so the same code serves batch jobs and Structured Streaming.
"""

__version__ = "0.1.0"
