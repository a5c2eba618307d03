"""Market basket analysis jobs that find products bought together."""
