"""End-to-end jobs over a folder of migration tables.

Each job takes the Spark session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns its result as a DataFrame; keyword
arguments name optional outputs the job also writes.
"""
