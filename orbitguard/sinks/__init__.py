"""Text renderings of results: the nominal log, the alarm log and batch audit files."""
