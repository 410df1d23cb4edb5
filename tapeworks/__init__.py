"""tapeworks: a Spark-native daily stock-market warehouse.

The library lands and reads the two market feeds (ticker listings and daily
OHLCV bars), deduplicates them, loads a ticker/date/price star schema
incrementally and exactly once, publishes the tables as Parquet, and computes
the price and volume measures a trading dashboard shows.  Every operator is a
``DataFrame -> DataFrame`` function built from Spark SQL built-ins, so
Catalyst prunes columns, pushes filters into the Parquet scans and plans the
shuffles.

Packages:

* ``tapeworks.functions`` -- column expressions (epoch times, New York trade
  dates, ISO-8601 parsing, calendar parts).
* ``tapeworks.sources`` -- table readers, JSON feed landing and reading, JDBC,
  lake export / publish / catalog registration.
* ``tapeworks.operators`` -- listings, bars, ledgers, warehouse builders and
  measures.
* ``tapeworks.plans`` -- whole jobs that read the raw tables under a root
  folder and return a result DataFrame.
* ``tapeworks.streaming`` -- Structured Streaming jobs.
"""

__version__ = "0.1.0"
