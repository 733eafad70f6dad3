"""Reusable relational steps: grouped statistics, thresholds, ordered top-k,
the film-to-genre bridge, genre pairs and streaming-friendly sketches."""
