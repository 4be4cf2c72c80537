"""tessera: a Spark-native retail sales warehouse.

Raw CRM and ERP extracts go in; a cleaned layer, a star schema (customer
and product dimensions plus a sales fact), data-quality checks and sales
reports come out.  Every step is a DataFrame transformation built from
Spark's own functions, so Catalyst plans it and the work is spread over the
cluster.

Packages:

* ``tessera.functions``  column expressions (string codes, dates, amounts)
* ``tessera.operators``  reusable DataFrame operators (latest row per key,
  version history, dense surrogate keys, key lookups, quality predicates)
* ``tessera.sources``    readers for the raw tables, delivered CSV files and
  delivered CSV lines
* ``tessera.plans``      the warehouse itself: clean layer, star schema,
  checks, reports, incremental merges and load jobs
* ``tessera.streaming``  continuous ingestion of delivered sales lines
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
