"""Jobs over a folder of landed tables: each takes (spark, tables folder) and returns a DataFrame."""
