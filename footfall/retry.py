"""Run a job again when it fails."""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import TypeVar

T = TypeVar("T")
log = logging.getLogger(__name__)


def run_with_retry(job: Callable[[], T], attempts: int = 2) -> T:
    """Run ``job``; on failure run it again, up to ``attempts`` runs in all."""
    for attempt in range(1, attempts + 1):
        try:
            return job()
        except Exception:
            if attempt == attempts:
                raise
            log.warning("job failed on attempt %d of %d; retrying", attempt, attempts, exc_info=True)
    raise RuntimeError("unreachable")
