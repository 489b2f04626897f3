"""Jobs: each function takes a SparkSession and the folder of input tables,
runs its steps on Spark (writing the tables it builds under a fresh run folder)
and returns the resulting DataFrame."""
