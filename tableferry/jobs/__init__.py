"""Jobs over a folder of source tables: one function per job taking (spark, source_dir)."""
