"""Product catalog analytics on Apache Spark.

The packages build on each other, from the most general to the most specific:

``functions``  column expressions for color lists, timestamps and JSON strings
``operators``  generic DataFrame operators with no catalog-specific logic
``sources``    readers and writers: Parquet, CSV, JSON, key-value entries and keyed tables
``plans``      catalog queries, expressed as DataFrame transformations
``stores``     the persisted catalog and the result tables kept in sync with it
``streaming``  Structured Streaming queries that write to and read from those tables
``jobs``       predefined jobs that run on a directory of input tables
"""

__version__ = "0.1.0"
