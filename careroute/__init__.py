"""careroute: locate people by their account address and measure trips between them.

Everything is a function from DataFrames to DataFrames, so it runs the same on a laptop
and on a cluster.  The sub-packages are:

* ``sources``   - reading tables, raw JSON records and REST endpoints;
* ``functions`` - column expressions (geodesy, JSON, text keys, skew-safe ordering);
* ``operators`` - the relational work: current accounts, role joins, routing, key-value replay;
* ``sinks``     - versioned tables, keyed hash upserts and atomic snapshots;
* ``streaming`` - Structured Streaming jobs that keep results up to date;
* ``plans``     - ready-to-run jobs that read a folder of tables and return a DataFrame.
"""

__version__ = "0.1.0"
