"""Where jobs keep the files and tables they produce.

A job that stores output needs a folder every executor can reach.  On a
cluster that is the shared folder named by ``spark.checkpoint.dir``; the same
folder backs ``DataFrame.checkpoint()``, which the merge jobs use to cut
lineage before replacing a table they read.  Only a local session (tests,
a laptop) may fall back to a fresh scratch folder, because a machine-local
folder is invisible to remote executors.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.storagelevel import StorageLevel

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_MERGE_KEPT_KEY = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def _is_local(spark: SparkSession) -> bool:
    master = spark.conf.get("spark.master", "") or ""
    return master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared folder, setting a scratch one only locally.

    The folder comes from the session's ``spark.checkpoint.dir``.  When that is
    unset and the session runs in local mode, a new scratch folder is made and
    registered as the checkpoint folder.  A non-local session without the
    setting raises, since a machine-local folder would lose data when an
    executor is lost.
    """
    configured = spark.conf.get(_CHECKPOINT_KEY, None)
    if not configured:
        try:
            configured = spark.sparkContext.getCheckpointDir()
        except Exception:
            configured = None
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{_CHECKPOINT_KEY} is not set; point it at a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="lodestar-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, job: str) -> str:
    """Return a fresh, not yet existing folder for one run of ``job``.

    Each run writes under its own folder, so a job never replaces output that
    another run produced.
    """
    return f"{shared_dir(spark)}/lodestar-runs/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder and return it as read back, so later steps do not redo it."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep_on_disk(df: DataFrame) -> None:
    """Keep the rows of ``df`` on the executors' disks once they are computed, until ``unpersist``.

    By default Spark does not merge the small partitions of rows that it keeps, and a
    short table would be written as hundreds of files.  The setting holds for ``df`` alone.
    """
    conf = df.sparkSession.conf
    before = conf.get(_MERGE_KEPT_KEY)
    conf.set(_MERGE_KEPT_KEY, "true")
    try:
        df.persist(StorageLevel.DISK_ONLY)
    finally:
        conf.set(_MERGE_KEPT_KEY, before)


def run_database(spark: SparkSession, job: str) -> str:
    """Create and return a catalog database whose tables live in a run folder."""
    name = f"lodestar_{job}_{uuid.uuid4().hex[:12]}"
    location = new_run_dir(spark, job) + "/warehouse"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def job_targets(spark: SparkSession, job: str, output: str | None = None,
                database: str | None = None) -> tuple[str, str]:
    """The folder and the database a job writes to: the caller's, or fresh ones.

    A caller who names the same places again replaces or resumes the earlier run.
    """
    if database is None:
        database = run_database(spark, job)
    else:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    return (output or new_run_dir(spark, job)).rstrip("/"), database


def file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and ``path`` as one of its own."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), place


def take_place(spark: SparkSession, fresh: str, target: str) -> None:
    """Move the folder ``fresh`` to ``target``; what stood there moves to ``_earlier`` beside it."""
    parent, _, name = target.rstrip("/").rpartition("/")
    mark = f"{name}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    files, place = file_system(spark, target)
    new, aside = (spark._jvm.org.apache.hadoop.fs.Path(p) for p in (fresh, f"{parent}/_earlier/{mark}"))
    files.mkdirs(aside.getParent())
    held = files.exists(place)
    if held and not files.rename(place, aside):
        raise OSError(f"cannot move {target} aside; the new output is at {fresh}")
    if not files.rename(new, place):
        if held:
            files.rename(aside, place)
        raise OSError(f"cannot move the new output from {fresh} to {target}")


@contextmanager
def replacing(spark: SparkSession, target: str) -> Iterator[str]:
    """A new folder to write to, which takes the place of ``target`` when the block ends.

    Until then ``target`` holds its earlier contents, and a block that fails leaves
    them there.  They are moved to ``_earlier`` beside the target, not deleted; Spark's
    readers pass over folders of that name.
    """
    parent, _, name = target.rstrip("/").rpartition("/")
    files, fresh = file_system(spark, f"{parent}/_unfinished/{name}-{uuid.uuid4().hex[:12]}")
    try:
        yield fresh.toString()
    except BaseException:
        files.delete(fresh, True)
        raise
    take_place(spark, fresh.toString(), target)
