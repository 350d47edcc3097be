"""Track job progress so that a restart can skip finished steps and retry unfinished ones."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from voltmart.storage import (
    exists,
    join_path,
    list_visible_names,
    read_marker,
    write_marker,
)


@dataclass(frozen=True)
class Ledger:
    """A directory of marker files that track a job's steps. Use a separate directory for each logical run."""

    spark: SparkSession
    folder: str

    def __contains__(self, step: str) -> bool:
        """Return whether the step has finished."""
        return exists(self.spark, self._path("finished", step))

    def add(self, step: str) -> None:
        """Mark the step as finished."""
        write_marker(self.spark, self._path("finished", step))

    def begin(self, step: str, payload: str) -> None:
        """Record the start of a step that must run to completion, with the ``payload`` needed to retry it."""
        write_marker(self.spark, self._path("begun", step), payload)

    def unfinished(self) -> dict[str, str]:
        """Return the payloads of started but unfinished steps, keyed by step name."""
        started, finished = (
            set(list_visible_names(self.spark, self._path(state)))
            for state in ("begun", "finished")
        )
        return {
            step: read_marker(self.spark, self._path("begun", step))
            for step in sorted(started - finished)
        }

    def _path(self, *parts: str) -> str:
        return join_path(self.folder, *parts)
