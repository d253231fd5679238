"""starhouse: a Spark toolkit for star-schema warehouses built from connection-attempt logs.

The package turns a raw log of connected-TV connection attempts into a star schema
(four dimensions and one fact), keeps that star current with incremental and
streaming loads, checks its keys, and serves the reports that read it.  Every
operator is a plain function over Spark DataFrames, so the same code runs on a
laptop session and on a cluster.

Subpackages:

* ``functions`` - column expressions for the log's fields (missing tokens, dates,
  locality split, flags, status).
* ``sources`` - reading and writing tables, CSV drops, JDBC, versioned star storage.
* ``operators`` - validation, dimensions, facts, checks, reports and analytics.
* ``plans`` - end-to-end jobs that read a data folder and return one DataFrame.
* ``streaming`` - Structured Streaming jobs over landed log files.
"""

__version__ = "0.1.0"
