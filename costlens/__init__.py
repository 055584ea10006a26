"""costlens: unit-cost anomaly detection for retail stock, as Spark DataFrame jobs.

The unit cost of a stock line is its value divided by its quantity (the moving
average price).  costlens compares each site's daily unit cost with the other
sites of its sales organisation and with its own recent history, scores the
departures at site, state and organisation level, estimates the money involved,
and builds review queues, drill-downs and a reviewer decision log on top.

Layout:

* ``costlens.sources``   - typed table readers, snapshot merging, decision and
  grid-export decoding, and the table sinks.
* ``costlens.functions`` - Column expressions shared by the operators.
* ``costlens.operators`` - DataFrame -> DataFrame transformations.
* ``costlens.plans``     - named jobs of (spark, data_dir) -> DataFrame.
* ``costlens.streaming`` - Structured Streaming jobs over snapshot loads and
  reviewer submissions.
"""

__version__ = "0.1.0"
