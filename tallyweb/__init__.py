"""tallyweb: survey statistics and co-occurrence networks as Spark DataFrame jobs.

The package has three layers:

* ``functions`` - Column-to-Column helpers (parsing dirty text, flags, array helpers).
* ``operators`` - DataFrame-to-DataFrame building blocks (deduplication, contingency
  tables and tests, graph construction and centralities).
* ``plans`` - the named jobs that read the survey and catalogue tables and compose the
  operators; ``streaming`` holds the incremental variants.

Every operator is lazy: it returns a DataFrame whose plan Catalyst optimises and runs
on the cluster. Nothing is collected to the driver except one-row scalars.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
