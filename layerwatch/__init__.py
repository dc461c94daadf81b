"""Layer-by-layer thermal defect monitoring for metal 3D prints, on Apache Spark."""

import sys

from pyspark import cloudpickle

from layerwatch.settings import Detection, Pacing

__all__ = ["Detection", "Pacing"]

# Pickle the few functions that run inside tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
