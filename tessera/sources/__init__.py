"""Reading raw inputs: stored tables, declared schemas and delivered CSV files."""
