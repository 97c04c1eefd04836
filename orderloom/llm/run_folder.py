"""Checkpointed output for a multi-stage job, allowing it to resume after an application failure."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from orderloom.storage import Location

log = logging.getLogger(__name__)


class RunFolder:
    """An output folder with one subfolder per completed stage. It never overwrites data and assumes a single writer.

    The folder is tied to its original `inputs` by a fingerprint of their URIs and sizes. A folder with a different
    fingerprint or unrelated contents is rejected, to avoid mixing stages from different corpora.
    """

    def __init__(self, spark: SparkSession, path: str, inputs: Sequence[str]):
        self._root = Location(spark, path.rstrip("/"))
        input_metadata = [
            (table.qualified_uri(), table.size())
            for table in (Location(spark, uri) for uri in inputs)
        ]
        marker = (
            self._root
            / f"_inputs-{hashlib.sha256(repr(input_metadata).encode()).hexdigest()}"
        )
        if not marker.exists():
            if self._root.names():
                raise FileExistsError(
                    f"{path} is not empty, and was not started from these inputs"
                )
            marker.create_marker()

    def finished(self, stage: str, write_fn: Callable[[str], None]) -> Location:
        """Return the stage's folder. If it is missing, run `write_fn` on a temporary path and rename it on success."""
        stage_dir = self._root / stage
        if stage_dir.exists():
            log.info("%s is finished already", stage_dir.uri)
            return stage_dir
        with self._root.scratch_folder(f"_{stage}") as scratch_dir:
            temp_dir = scratch_dir / stage
            write_fn(temp_dir.uri)
            temp_dir.move_to(stage_dir)
        log.info("wrote %s", stage_dir.uri)
        return stage_dir
