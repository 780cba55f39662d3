"""Materialize intermediate results in the cluster's shared checkpoint folder."""

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from funnelmart.session import configured
from funnelmart.sources.files import TemporaryFolder

_intermediate_folders: ContextVar[list[TemporaryFolder]] = ContextVar("intermediates")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may do without the setting; it uses the temporary folder.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder in shared storage that is deleted on application exit."""
    return TemporaryFolder(
        spark, get_shared_folder(spark), f"funnelmart-{purpose}"
    ).path


def _create_intermediate_path(spark: SparkSession) -> str:
    folder = TemporaryFolder(spark, get_shared_folder(spark), "funnelmart-step")
    _intermediate_folders.get([]).append(folder)
    return f"{folder.path}/rows"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so it is computed only once.

    This truncates the lineage in a way that survives executor loss. Unlike an RDD checkpoint, a
    Parquet copy supports column pruning and gives the optimizer accurate size statistics. The copy
    is deleted when the enclosing ``discarding_intermediates`` exits, or else on application exit.
    """
    path = _create_intermediate_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Materialize ``df`` with zstd compression, bucketed by ``key`` for shuffle-free joins.

    Each task writes one file per bucket it has rows for, so input partitions should hold few keys.
    """
    spark = df.sparkSession
    table = f"funnelmart_step_{uuid4().hex}"
    conf_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    writer = df.write.bucketBy(
        min(int(spark.conf.get(conf_key)) for conf_key in conf_keys), key
    )
    writer.saveAsTable(
        table, "parquet", path=_create_intermediate_path(spark), compression="zstd"
    )
    # Bucketing requires a catalog table. The plan keeps the bucket spec after the table is dropped.
    bucketed = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return bucketed


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which shuffle files are deleted as soon as each action completes."""
    return configured(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


@contextmanager
def discarding_intermediates() -> Iterator[None]:
    """Delete the intermediate results materialized by a block or function when it exits.

    Intended for jobs that write their results to tables. It also prevents streaming queries from
    filling the checkpoint folder.
    """
    folders: list[TemporaryFolder] = []
    token = _intermediate_folders.set(folders)
    try:
        yield
    finally:
        _intermediate_folders.reset(token)
        for folder in folders:
            folder.remove()
