"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from bridgeflow.session import apply_default_settings, is_local
from bridgeflow.sources.folders import TempDirectory

_scoped_temp_dirs: ContextVar[list[TempDirectory] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session, whose executors share one disk, may go without the setting.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not is_local(sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="bridgeflow-"))
    return sc.getCheckpointDir()


def allocate_scratch_dir(spark: SparkSession) -> str:
    """Return a new shared path that is deleted when its `scratch_scope` or the application ends."""
    temp_dir = TempDirectory(spark, get_shared_dir(spark))
    scoped_dirs = _scoped_temp_dirs.get()
    if scoped_dirs is None:
        temp_dir.remove_at_exit()
    else:
        scoped_dirs.append(temp_dir)
    return f"{temp_dir.path}/data"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track scratch directories allocated inside the block and delete them on exit."""
    scoped_dirs: list[TempDirectory] = []
    token = _scoped_temp_dirs.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_temp_dirs.reset(token)
        for temp_dir in scoped_dirs:
            temp_dir.remove()


def materialize(
    df: DataFrame, target_session: SparkSession | None = None, **options: str
) -> DataFrame:
    """Compute `df` once and truncate its lineage, reloading it in `target_session` if given.

    Unlike a checkpoint, Parquet lets downstream steps prune columns and count rows without a full
    scan. `options` are passed to the writer.
    """
    return _write_and_reload(
        df, allocate_scratch_dir(df.sparkSession), target_session, options
    )


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df`, then delete its intermediate scratch directories."""
    path = allocate_scratch_dir(spark)
    with scratch_scope():
        return _write_and_reload(build_df(), path, spark, {})


def _write_and_reload(
    df: DataFrame,
    path: str,
    target_session: SparkSession | None,
    options: dict[str, str],
) -> DataFrame:
    apply_default_settings(df.sparkSession)
    df.write.options(**options).parquet(path)
    return (target_session or df.sparkSession).read.schema(df.schema).parquet(path)
