"""Progress reporting for pipeline runs."""

from __future__ import annotations

import logging
from collections.abc import Callable
from enum import StrEnum

logger = logging.getLogger(__name__)


class Step(StrEnum):
    """Steps that a run completes before it publishes."""

    STAGED = "sources staged"
    DIMENSIONS_MERGED = "dimensions merged"
    FACTS_MERGED = "facts merged"
    REPORT_WRITTEN = "report written"
    CUSTOMERS_ERASED = "customers erased"


# Callback invoked with each completed step and its metrics.
StepListener = Callable[[Step, object], None]


def log_step(step: Step, outcome: object) -> None:
    logger.info("%s: %s", step, outcome)
