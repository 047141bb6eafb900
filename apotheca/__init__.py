"""apotheca: sales analytics for a pharmacy chain on Spark.

Daily sales arrive as uploaded monthly files and as a point-of-sale feed. The
library keeps the current version of each file, enriches days with therapy
groups, calendar labels and performance flags, gates each outlet on data
quality, publishes Parquet tables, and answers the business questions over
them. Everything is DataFrame expressions; streaming jobs keep the tables
current as data lands.
"""

__version__ = "0.1.0"
