"""Shipping the package's Python task functions to executors.

The few functions that run inside Python tasks (per-partition folds and
stateful streaming steps) are serialized with their code, so executors do
not need the package installed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value when Spark sends them to tasks."""
    module = sys.modules[module_name]
    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass
