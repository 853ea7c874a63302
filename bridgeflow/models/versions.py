"""Model versioning in numbered subdirectories, so retraining never overwrites a saved model."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from bridgeflow.sources.folders import Folder
from bridgeflow.sources.scratch import allocate_scratch_dir

_LATEST = "latest"


@contextmanager
def new_version(spark: SparkSession, model_dir: str | None) -> Iterator[str]:
    """Yield the path for the next version, and mark it as latest if the block succeeds."""
    folder = Folder(spark, model_dir or allocate_scratch_dir(spark))
    version_numbers = [
        int(entry[1:]) for entry in folder.entries() if re.fullmatch(r"v\d+", entry)
    ]
    version = f"v{max(version_numbers, default=0) + 1}"
    yield f"{folder.path}/{version}"
    folder.write_text(_LATEST, version)


def latest_version(spark: SparkSession, model_dir: str) -> str:
    """Return the path of the latest successfully saved version."""
    folder = Folder(spark, model_dir)
    if not (version := folder.read_text(_LATEST)):
        raise FileNotFoundError(f"no model has been saved in {model_dir}")
    return f"{folder.path}/{version}"
