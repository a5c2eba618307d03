"""Approximate aggregations with documented error bounds, for when exact ones are too expensive."""
