"""Jobs that convert orders to other file formats, and import or export database tables."""
