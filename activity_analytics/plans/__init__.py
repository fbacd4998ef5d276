"""Jobs: each reads a folder of tables (``tables_dir``) and returns a DataFrame."""
