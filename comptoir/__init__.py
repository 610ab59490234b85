"""comptoir: customer and purchase KPIs on Spark.

Raw customer (``clients``) and purchase (``achats``) files go through three
layers: bronze keeps the landed text lines with their file and line number,
silver cleans, types and de-duplicates them, and gold holds the business
indicators (customer counts, revenue and growth by year, month, week, day and
country).  Gold tables are published as JSON document collections with
freshness metadata and can be read back through small serving functions.

Every step is a DataFrame transformation built on Spark's own functions, so
Catalyst prunes columns, pushes filters into the Parquet scans and plans the
shuffles.
"""

__version__ = "0.1.0"
