"""feedloom: config-driven loading of raw CSV feeds into typed, validated tables on Spark.

Subpackages:

* ``functions`` -- column expressions: month-first dates, recoding, pattern
  stripping, whole-number conversion, load stamps.
* ``operators`` -- DataFrame steps: the cleaning chain, the table contract
  (align, convert, check, split, keys, defaults), post-load checks and
  profiles, load-history and feed audits.
* ``sources`` -- feed configs, declared targets, CSV files bound by header.
* ``sinks`` -- typed catalog tables (create, append, reload) and external
  databases.
* ``plans`` -- whole jobs: the config-driven load, all feeds, resume after a
  stop, and report jobs over a folder of Parquet tables.
* ``streaming`` -- the incremental load of files as they land.
"""

import sys

try:
    # Python tasks (header reads, config checks) carry this package's code with
    # them, so executors need no separate installation of it.
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, ValueError):
    pass

__version__ = "0.1.0"
