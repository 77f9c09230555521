"""Explainable distress scores for listed issuers, computed on Spark."""

import sys

from pyspark import cloudpickle

from brinkwatch.session import build_session
from brinkwatch.settings import Settings
from brinkwatch.stages import Run

__all__ = ["Run", "Settings", "build_session"]

# Pickle task-side helpers by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
