"""Text processing jobs for user logs and documents."""
