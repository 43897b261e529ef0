"""Retry helper for job steps."""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import TypeVar

log = logging.getLogger(__name__)

Result = TypeVar("Result")


def retry_once(step_name: str, step: Callable[[], Result]) -> Result:
    """Run an idempotent step, retrying once on failure. A second failure propagates to the caller."""
    try:
        return step()
    except Exception as error:
        log.warning("%s failed and is tried once more: %s", step_name, error)
        return step()
