"""clickstrand: clickstream and event analytics as composable Spark DataFrame jobs.

The package turns raw collector output (log lines, JSON feeds, queue records and
trade rows) into typed rows, sliding-window counts and rankings, exact and
approximate visitor counts, running totals and word counts.  Every operator is a
``DataFrame -> DataFrame`` function so that Catalyst plans, shuffles and
optimises the whole job; ``clickstrand.plans`` composes them into end-to-end
jobs and ``clickstrand.streaming`` runs the same logic on Structured Streaming.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]

import sys as _sys

try:
    # Ship this package's functions to Python workers by value, so pandas UDFs
    # run on executors where the package is not installed.
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
