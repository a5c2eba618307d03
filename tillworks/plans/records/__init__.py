"""Jobs that apply schemas to raw lines, rosters and lists and query the resulting records."""
