"""Inputs: landing tables, sensor catalogs, rule files, telemetry exports."""
