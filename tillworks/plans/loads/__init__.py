"""Full and incremental loads from the exports and the database into persisted tables."""
