"""tidewater: sea-surface temperature risk scoring and restoration budget planning on Spark.

Every operator is a DataFrame -> DataFrame (or Column -> Column) function, so jobs
compose with ``df.transform`` and Catalyst sees one plan end to end.
"""

import sys

from pyspark import cloudpickle

from tidewater.config import DEFAULTS, PlanParams

# Functions that run inside Python workers (solver kernel, partition scans, fetchers) are
# shipped by value, so executors need no copy of this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["PlanParams", "DEFAULTS"]
