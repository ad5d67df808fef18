"""Track which tables a run has completed so that a restart can skip them."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import TypeVar

from pyspark.sql import SparkSession

from marketlake.sources import storage

log = logging.getLogger(__name__)

_RUN_MARKER = "_RUN"

Figures = TypeVar("Figures", bound=dict | None)


@dataclass(frozen=True)
class Run:
    """A logical pipeline run. Attempts with the same `id`, such as a date, reuse completed output.

    Each completed directory gets a marker file containing the run ID. The marker is stored inside
    the directory, so any overwrite removes it and a partial write is never treated as complete.
    """

    id: str = field(default_factory=lambda: uuid.uuid4().hex)

    def once(
        self, spark: SparkSession, path: str, write: Callable[[], Figures]
    ) -> Figures:
        """Call `write` unless this run has already written `path`, and return the write metrics."""
        marker_path = storage.join_path(path, _RUN_MARKER)
        saved_state = storage.read_state_file(spark, marker_path)
        if saved_state and saved_state["run"] == self.id:
            log.info("Run %s has already written %s", self.id, path)
            return saved_state["figures"]
        if saved_state:
            # Overwrites are not atomic, so clear the marker first in case this one is interrupted.
            storage.write_state_file(spark, marker_path, {})
        metrics = write()
        storage.write_state_file(
            spark, marker_path, {"run": self.id, "figures": metrics}
        )
        log.info("Wrote %s: %s", path, metrics)
        return metrics
