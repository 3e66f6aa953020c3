"""Network-flow analytics on Spark: load, clean, aggregate, score, alert and publish."""

import sys

from pyspark import cloudpickle

from flowsieve.settings import ForestSettings, LoadClock, TrafficRules
from flowsieve.sources.warehouse import Warehouse

__all__ = ["ForestSettings", "LoadClock", "TrafficRules", "Warehouse"]

# Pickle by value so that the few NumPy helpers that run in tasks are serialized with the task and
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
