"""lendwise: consumer-loan warehouse loads and credit-risk reports on PySpark.

The package reads the extracts of a normalized loan database (Parquet, JDBC or
SQL dump text), builds a star-schema warehouse by full refresh or upsert,
audits keys and references, and computes portfolio risk reports. Everything is
expressed as DataFrame transformations so that Catalyst plans the work and
executors run it.

Layout:
    sources    readers of source tables, dump text and JDBC; table storage
    functions  column expressions (dates, rounding, labels, text)
    operators  generic DataFrame operators (decode, grain collapse, merge, top-k)
    plans      the jobs: wide frame, reports, warehouse loads, audits
    streaming  Structured Streaming jobs over the same extracts
"""

__version__ = "0.1.0"
