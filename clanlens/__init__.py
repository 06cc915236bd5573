"""Profiling, cleaning, modelling and monitoring of clan data on Apache Spark."""

from clanlens.runtime import build_session
from clanlens.spec import TableSpec

__all__ = ["TableSpec", "build_session"]
__version__ = "0.1.0"
