"""DataFrame operators of the monitoring dataflow."""
