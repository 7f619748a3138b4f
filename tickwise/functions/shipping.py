"""Make Python functions that run inside Spark tasks independent of how executors
were set up: functions of this package are pickled by value, so grouped
pandas functions work even where the package is not installed."""

import sys

from pyspark import cloudpickle


def ship_package_by_value() -> None:
    cloudpickle.register_pickle_by_value(sys.modules["tickwise"])
