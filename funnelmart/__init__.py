"""Hiring-funnel and sales-lifecycle analytics for a staffing marketplace, on Apache Spark."""

import sys

from pyspark import cloudpickle

from funnelmart.rules import Settings
from funnelmart.session import build_session
from funnelmart.sources.raw import RawTables
from funnelmart.sources.warehouse import Warehouse

__all__ = ["RawTables", "Settings", "Warehouse", "build_session"]

# Serialize the library's code with each task so it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
