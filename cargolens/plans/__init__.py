"""Jobs: operators bound to input folders, each runnable as ``job(spark, source_dir)``."""
