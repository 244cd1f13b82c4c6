"""Rule-based monitoring of spacecraft sensor telemetry on Spark.

The package turns raw deliveries (typed reading rows or CSV export lines),
sensor catalogs (YAML text) and rule files (JSON text) into clean readings,
per-sensor threshold / step / persistence alarms, per-frame AND/OR
correlations, prioritized alarm logs, nominal snapshots, batch audit files
and run summaries.  Every job is a DataFrame-to-DataFrame function; the
``plans`` modules wire them into table jobs, file runs and streams.
"""

__all__ = ["functions", "sources", "operators", "plans", "sinks", "streaming"]
