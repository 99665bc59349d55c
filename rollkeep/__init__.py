"""Archive and downsample time-series tables with Spark."""

import sys

from pyspark import cloudpickle

from rollkeep.operators.downsample import downsample
from rollkeep.operators.retention import retain
from rollkeep.operators.thinning import thin
from rollkeep.plans.bucket_run import adopt_rollups, back_up_bucket, run_bucket
from rollkeep.plans.measurement_run import Outcome, run_measurement
from rollkeep.plans.policy import Policy
from rollkeep.session import build_session
from rollkeep.sinks.outputs import Outputs
from rollkeep.sinks.table import Table
from rollkeep.sources.bucket import Bucket

__all__ = [
    "Bucket",
    "Outcome",
    "Outputs",
    "Policy",
    "Table",
    "adopt_rollups",
    "back_up_bucket",
    "build_session",
    "downsample",
    "retain",
    "run_bucket",
    "run_measurement",
    "thin",
]

# Pickle the few Python functions that run in tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
