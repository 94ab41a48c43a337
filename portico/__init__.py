"""portico: analytics jobs on Spark DataFrames.

Loading, cleaning and profiling tables, extracting fund records from stored
web pages, multi-criteria ranking, tabular and text features, classifier
comparison, clustering, regression, recommendation by vector similarity and
streaming ingestion. Every job is a plan of DataFrame / SQL operations that
Spark distributes; nothing whole passes through the driver.
"""

__version__ = "0.1.0"
