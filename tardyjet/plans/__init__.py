"""Jobs and per-folder queries that wire operators to tables and paths."""
