"""A taxi trip data warehouse built on Apache Spark.

Transforms raw trip files into typed Bronze tables, clean Silver tables and Gold marts, with a quality gate after each
layer and an audit row for every attempt. See the README for the package layout.
"""

from farehouse.period import DEFAULT_PERIOD, Period
from farehouse.sources.warehouse import Warehouse

__all__ = ["DEFAULT_PERIOD", "Period", "Warehouse"]
