"""Column expressions for recoding values, extracting time parts and building feature crosses."""
