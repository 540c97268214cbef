"""Airline route economics on Spark: profitability and its drivers by route and aircraft type.

``operators`` and ``models`` transform DataFrames, ``sources`` reads and writes them, and ``plans``
and ``streaming`` compose them into jobs. ``python -m aeromargin --help`` lists the jobs.
"""

from aeromargin.policy import STANDARD_POLICY, AllocationPolicy
from aeromargin.session import build_session

__all__ = ["STANDARD_POLICY", "AllocationPolicy", "build_session"]
