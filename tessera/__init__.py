"""tessera: applied data-science jobs expressed as Spark DataFrame plans.

The package is split into

* ``sources``   - readers, writers and payload flatteners (files, snapshots, JDBC, JSON);
* ``functions`` - ``Column`` builders (parsing, calendars, distributions, text rules);
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (cleaning, windows,
  statistics, time series, recommendation, clustering, learning, text);
* ``plans``     - end-to-end jobs that bind operators to named input tables;
* ``streaming`` - incremental file ingest with Structured Streaming.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
