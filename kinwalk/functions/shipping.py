"""Serialization support for running code on executors that do not have this package installed."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value instead of by reference, so they are sent with their tasks.

    The functions may use NumPy, pandas and Arrow. Any module they use from this package must also be registered.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
