"""Named jobs of (spark, data_dir, **parameters) returning lazy DataFrames, and their reference SQL."""
