"""Jobs over named input tables: each reads a folder of tables and returns a result DataFrame."""
