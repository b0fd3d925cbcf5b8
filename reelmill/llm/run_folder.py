"""Step checkpoints that let a new Spark application resume a failed run."""

import json
import logging
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from reelmill import filesystem
from reelmill.workspace import scratch_scope

log = logging.getLogger(__name__)


class RunFolder:
    """A checkpoint directory tied to one set of `inputs`. Supports one writer at a time.

    Each step writes to a `.draft` staging path that is renamed on success, so the storage must
    support atomic directory renames. A failed step's staging path is not cleaned up automatically.
    """

    def __init__(self, spark: SparkSession, folder: str, inputs: dict):
        self._spark, self._folder = spark, folder
        inputs_path = f"{folder}/inputs.json"
        saved_inputs = filesystem.read_bytes(spark, inputs_path)
        if saved_inputs is None:
            if not all(
                path.endswith(".draft")
                for path in filesystem.glob(spark, f"{folder}/*")
            ):
                raise ValueError(
                    f"{folder} is neither empty nor the folder of a resumable run."
                )
            filesystem.write_bytes(
                spark, inputs_path, json.dumps(inputs, indent=2).encode()
            )
        elif json.loads(saved_inputs) != inputs:
            raise ValueError(
                f"The run in {folder} began with other inputs: {json.loads(saved_inputs)}"
            )

    def step(self, name: str, write: Callable[[str], None]) -> str:
        """Return a step's output path, first calling `write` if the step has not completed."""
        path = f"{self._folder}/{name}"
        if not filesystem.glob_exists(self._spark, path):
            staging_path = f"{path}.{uuid4().hex[:12]}.draft"
            with scratch_scope():
                write(staging_path)
            filesystem.rename(self._spark, staging_path, path)
        return path

    def table(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Checkpoint a DataFrame as a Parquet `step`, read it back and log its row count."""
        df = self._spark.read.parquet(
            self.step(name, lambda path: compute().write.parquet(path))
        )
        log.info("%s: %d rows", name, df.count())
        return df
