"""Jobs that keep stored tables up to date: table definitions, dependencies and refresh strategies."""
