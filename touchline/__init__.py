"""League tables, form, ratings and data-quality jobs for football results, on Apache Spark."""

from touchline.rules import Rules
from touchline.session import build_session

__all__ = ["Rules", "build_session"]
