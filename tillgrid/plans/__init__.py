"""Jobs over a folder of tables: each function takes a SparkSession and the folder's path."""
