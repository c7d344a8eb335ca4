"""historize: history-preserving dimensional warehouse operators on Spark DataFrames.

The package turns dated operational records into Type 2 slowly changing
dimensions, a many-to-many bridge and a daily snapshot fact, by full rebuild
(the lake path) or incremental merge (the warehouse path), and validates the
result.  A banking model (accounts, account types, person links, names and
identifiers) is the worked configuration.

Sub-packages:

* ``functions`` - column expressions (dates, trimming, identifier parsing, flags)
* ``operators`` - generic, schema-independent operators (SCD2 build and merge,
  dense surrogate keys, point-in-time lookup, calendar, checks)
* ``sources``   - source readers with declared schemas, staging, table storage
* ``plans``     - the banking model: curation, gold tables, warehouse loads,
  normalised model, quality checks and the end-to-end lake and warehouse runs
* ``streaming`` - Structured Streaming landing, quarantine and dimension upkeep
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
