"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
from urllib.parse import urlparse
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from wardlake.sources.folder import Folder

_scratch_roots: dict[tuple[str, str], str] = {}
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    Where that is unset, a session on one machine uses its temporary folder, and a cluster its
    warehouse. A cluster refuses a ``file:`` location, which is a different folder on every machine,
    unless ``spark.wardlake.sharedMount`` is true to say that all machines mount it.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if spark.sparkContext.master.partition("[")[0] in ("local", "local-cluster"):
        return checkpoint_dir or f"file://{tempfile.gettempdir()}"
    shared_dir = checkpoint_dir or spark.conf.get("spark.sql.warehouse.dir")
    is_local = urlparse(shared_dir).scheme in (
        ("file",) if checkpoint_dir else ("file", "")
    )
    if is_local and spark.conf.get("spark.wardlake.sharedMount", "false") != "true":
        raise RuntimeError(
            f"{shared_dir} is local. Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return shared_dir


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the Spark application exits."""
    app_id = spark.sparkContext.applicationId
    shared_dir = shared_folder(spark)
    if (app_id, shared_dir) not in _scratch_roots:
        _scratch_roots[app_id, shared_dir] = Folder(spark, shared_dir).create_temporary(
            f"wardlake-{app_id}"
        )
    return f"{_scratch_roots[app_id, shared_dir]}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to scratch storage and reading it back.

    Unlike a checkpoint, the Parquet output gives Spark accurate size statistics for choosing join
    strategies and allows column pruning in downstream reads.
    """
    path = scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def read_together(*dfs: DataFrame) -> DataFrame:
    """Read several DataFrames returned by ``materialize`` in a single scan. Missing columns are null.

    A union would plan, compile and schedule the downstream operations once per input.
    """
    schema = StructType(
        list({field.name: field for df in dfs for field in df.schema}.values())
    )
    return (
        dfs[0]
        .sparkSession.read.schema(schema)
        .parquet(*[_materialized_paths[df] for df in dfs])
    )


def release(*dfs: DataFrame) -> None:
    """Delete the scratch files of DataFrames returned by ``materialize``. They must not be read afterwards.

    Other DataFrames are ignored, so only this application's own scratch files are ever deleted.
    """
    for df in dfs:
        if path := _materialized_paths.pop(df, None):
            Folder(df.sparkSession, path).remove()


def materialize_measured(rows: DataFrame, **metrics: Column) -> tuple[DataFrame, Row]:
    """Materialize a DataFrame and return it with aggregate metrics, e.g. for a loop's termination check.

    Metrics are computed from the written files, since observing the write could double-count retried tasks.
    """
    materialized_df = materialize(rows)
    return (
        materialized_df,
        materialized_df.agg(
            *[metric.alias(name) for name, metric in metrics.items()]
        ).first(),
    )
