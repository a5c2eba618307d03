"""Reports on customers, departments and orders."""
