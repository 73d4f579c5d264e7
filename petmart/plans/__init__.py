"""Jobs: whole computations over a source folder, each a function of (spark, source_dir)."""
