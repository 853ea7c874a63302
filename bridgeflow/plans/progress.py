"""Checkpoints of completed steps, so that an interrupted job can resume."""

from datetime import UTC, datetime

from bridgeflow.plans.warehouse import Warehouse


class RunCheckpoint:
    """The completed steps of the `job` run for timestamp `now`, stored one per line in a file.

    Every step is idempotent, so losing a checkpoint only costs time.
    """

    def __init__(self, warehouse: Warehouse, job: str, now: datetime):
        self._folder = warehouse.runs.child(job)
        self._file = now.astimezone(UTC).strftime("%Y%m%dT%H%M%SZ")
        self.finished = self._folder.read_text(self._file).split()

    def finish(self, step: str) -> None:
        self._record([*self.finished, step])

    def start_over(self) -> None:
        self._record([])

    def _record(self, steps: list[str]) -> None:
        self._folder.write_text(self._file, "\n".join(steps))
        self.finished = steps
