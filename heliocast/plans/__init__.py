"""Named jobs over the solar tables: each takes (spark, data_dir) and returns a DataFrame."""
