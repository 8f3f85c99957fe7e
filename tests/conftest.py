"""Fixtures for all tests."""

from table_helpers import odd, sf001, spark

__all__ = ["odd", "sf001", "spark"]
