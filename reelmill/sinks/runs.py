"""Input metadata for each batch run, recorded before processing starts."""

import json
from pathlib import PurePosixPath

from reelmill import filesystem
from reelmill.sinks.store import Store


class RunRecords:
    """Run metadata, stored as one write-once JSON file per run in `<store>/_runs`."""

    def __init__(self, store: Store):
        self._spark = store.spark
        self._folder = f"{store.location}/_runs"

    def last(self) -> int:
        """Return the highest started run ID, or 0 if no run has started."""
        paths = filesystem.glob(self._spark, f"{self._folder}/*.json")
        return max((int(PurePosixPath(path).stem) for path in paths), default=0)

    def inputs(self, run_id: int) -> dict | None:
        """Return the recorded inputs of a run, or None if it has not started."""
        content = filesystem.read_bytes(self._spark, f"{self._folder}/{run_id}.json")
        return content and json.loads(content)

    def begin(self, run_id: int, inputs: dict) -> None:
        """Record the inputs of a new run, or verify that a resumed run has the same inputs."""
        recorded_inputs = self.inputs(run_id)
        if recorded_inputs is None:
            content = json.dumps(inputs, indent=2).encode()
            filesystem.write_bytes(
                self._spark, f"{self._folder}/{run_id}.json", content
            )
        elif recorded_inputs != inputs:
            raise ValueError(f"Run {run_id} began with other inputs: {recorded_inputs}")
