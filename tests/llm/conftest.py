"""Session and table folders of the library's tests."""

from tests.conftest import sf001, spark

__all__ = ["sf001", "spark"]
