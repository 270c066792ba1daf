"""End-to-end jobs.

Each job takes a SparkSession and the folder holding the stored tables
(``<folder>/<table>.parquet``) and returns a DataFrame.  Jobs that write
tables put them in a fresh folder under the session's shared checkpoint
folder and return what they read back.
"""
