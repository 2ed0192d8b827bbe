"""Run pipeline stages in order and resume runs interrupted between or during stages."""

import json
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from candlework.sources.filesystem import Location
from candlework.sources.tables import UnreadableTableError

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """A pipeline step that reads the stored outputs of upstream stages."""

    name: str
    run: Callable[[], list[str]]
    """Runs the stage and returns its output folders, relative to the run folder."""
    settings: object = None
    """Configuration that affects the outputs. A completed stage is rerun if its settings change."""


@dataclass(frozen=True)
class StageTracker:
    """Track stage completion with marker files in the run folder.

    A stage's marker is cleared before it starts and written after its last output. The marker records
    the outputs, the settings and the upstream stage's run ID, so partial or stale output is never
    treated as complete.
    """

    spark: SparkSession
    folder: str

    def run(
        self,
        stages: Sequence[Stage],
        resume: bool = False,
        stop_after: str | None = None,
    ) -> list[str]:
        """Run stages through ``stop_after``, skipping completed ones if ``resume``. Return the names of those run."""
        stage_names = [stage.name for stage in stages]
        if stop_after is not None and stop_after not in stage_names:
            raise ValueError(
                f"There is no stage {stop_after!r}; the stages are {', '.join(stage_names)}."
            )
        executed_stages, upstream_run_id = [], None
        for stage in stages:
            fingerprint = {"after": upstream_run_id, "settings": repr(stage.settings)}
            marker = self._read_note(stage.name) if resume else {}
            if marker.get("basis") == fingerprint and self._are_complete(
                marker["outputs"]
            ):
                log.info("Stage %s is already finished", stage.name)
            else:
                log.info("Stage %s starts", stage.name)
                self._note_file(stage.name).write_text("")
                marker = {
                    "outputs": stage.run(),
                    "basis": fingerprint,
                    "run": uuid.uuid4().hex,
                }
                self._note_file(stage.name).write_text(json.dumps(marker))
                executed_stages.append(stage.name)
            if stage.name == stop_after:
                break
            upstream_run_id = marker["run"]
        return executed_stages

    def outputs_of(self, stage_name: str) -> list[str]:
        """Return the output folders of a completed stage."""
        if not (marker := self._read_note(stage_name)):
            raise UnreadableTableError(
                f"The stage {stage_name!r} of the run at {self.folder} has not finished."
            )
        return marker["outputs"]

    def _are_complete(self, outputs: Sequence[str]) -> bool:
        return all(
            Location(self.spark, f"{self.folder}/{output}").is_complete()
            for output in outputs
        )

    def _read_note(self, stage_name: str) -> dict:
        marker_file = self._note_file(stage_name)
        try:
            return json.loads(marker_file.read_text()) if marker_file.exists() else {}
        except ValueError:
            return {}

    def _note_file(self, stage_name: str) -> Location:
        return Location(self.spark, f"{self.folder}/progress/{stage_name}.json")
