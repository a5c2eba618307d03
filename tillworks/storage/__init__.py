"""Output storage: export folders, versioned tables and the cluster's shared work folder."""
