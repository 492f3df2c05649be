"""Mirror paginated JSON APIs into clean, typed tables with Apache Spark."""

import sys

from pyspark import cloudpickle

from pagemirror.config import PROJECTS, ColumnSpec, Envelope, Layout, MemberRule

__all__ = ["PROJECTS", "ColumnSpec", "Envelope", "Layout", "MemberRule"]

# Pickle by value so the few functions that run in Python workers are serialized with their tasks
# and executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
