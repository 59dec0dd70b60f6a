"""Approximate aggregations with documented error bounds, based on sketches and samples."""
