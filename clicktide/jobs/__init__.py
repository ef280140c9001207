"""Job entry points. Each job takes its input and output locations as arguments.

Streaming jobs take a ``Run``, can be stopped and resumed, and return their main output table.
"""

from clicktide.jobs import (
    custom,
    estimates,
    exports,
    funnels,
    ingestion,
    joins,
    navigation,
    payments,
    timers,
    traffic,
    users,
    windows,
    words,
)
from clicktide.jobs.registry import JOBS

__all__ = [
    "JOBS",
    "custom",
    "estimates",
    "exports",
    "funnels",
    "ingestion",
    "joins",
    "navigation",
    "payments",
    "timers",
    "traffic",
    "users",
    "windows",
    "words",
]
