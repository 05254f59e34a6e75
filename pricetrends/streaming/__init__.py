"""Reports kept current over streamed rows, surviving stops and restarts."""
