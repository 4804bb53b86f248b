"""Storage helpers for any Spark-compatible file system, including shared scratch space."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.encoding import typed_literal
from holdfast.schemas import Columns, to_ddl
from holdfast.session import is_local

_FINISHED = "_FINISHED"
_scratch_lock = threading.Lock()


@dataclass(frozen=True)
class Folder:
    """A storage path that jobs read and write. `folder / "name"` returns a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        if name in ("", ".", "..") or "/" in name:
            raise ValueError(f"{name!r} does not name something inside {self.path}.")
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def holds(self, uri: str) -> bool:
        """Return whether a fully qualified URI is under this folder."""
        file_system, path = self._resolve()
        return uri.startswith(
            file_system.makeQualified(path).toString().rstrip("/") + "/"
        )

    def read(self, columns: Columns) -> DataFrame:
        """Read the Parquet table at this path. The explicit schema avoids a schema inference job."""
        return self.spark.read.schema(to_ddl(columns)).parquet(self.path)

    def read_or_empty(self, columns: Columns) -> DataFrame:
        return self.read(columns) if self.exists() else empty_table(self.spark, columns)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the Parquet table at this path with `rows` and read it back."""
        rows.write.mode("overwrite").parquet(self.path)
        return self.spark.read.schema(rows.schema).parquet(self.path)

    def publish(self, rows: DataFrame) -> DataFrame:
        """Write `rows` as the next table version. Readers see the previous version until the write completes."""
        version_folder = (
            self / f"{int(max(self.finished_children(), default=0)) + 1:010d}"
        )
        published_df = version_folder.replace(rows)
        version_folder.mark_finished()
        return published_df

    def newest_edition(self) -> str:
        """Return the folder name of the latest published version."""
        if not (versions := self.finished_children()):
            raise FileNotFoundError(f"The table {self.path} does not exist yet.")
        return versions[-1]

    def mark_finished(self) -> None:
        """Write a completion marker. Unlike `_SUCCESS`, it does not depend on the output committer."""
        file_system, marker = (self / _FINISHED)._resolve()
        file_system.create(marker, True).close()

    def is_finished(self) -> bool:
        return (self / _FINISHED).exists()

    def finished_children(self) -> list[str]:
        file_system, marker_glob = (self / "*" / _FINISHED)._resolve()
        return sorted(
            marker.getPath().getParent().getName()
            for marker in file_system.globStatus(marker_glob) or []
        )

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def empty_table(spark: SparkSession, columns: Columns) -> DataFrame:
    null_exprs = [
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in columns.items()
    ]
    return spark.range(1).selectExpr(*null_exprs).filter("false")


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], columns: Columns
) -> DataFrame:
    """Build a single-partition DataFrame from a few rows. Unlike `createDataFrame`, this starts no Python workers."""
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.range(0, 1, numPartitions=1).select(
        F.inline(typed_literal(records, f"array<struct<{to_ddl(columns)}>>"))
    )


def scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """Return a unique scratch folder accessible to all executors."""
    return Folder(spark, _checkpoint_dir(spark)) / f"{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared scratch space so the result survives executor loss."""
    _checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stage_parquet(rows: DataFrame, purpose: str) -> DataFrame:
    """Like `materialize`, but write Parquet so downstream reads benefit from column pruning."""
    return scratch_folder(rows.sparkSession, purpose).replace(rows)


def stage_parquet_zstd(rows: DataFrame, purpose: str) -> DataFrame:
    """Like `stage_parquet`, for input-sized tables. Zstandard compresses IDs and text much better than the default."""
    path = scratch_folder(rows.sparkSession, purpose).path
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`. Only a local session may leave that unset."""
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _scratch_lock:
        current_dir = context.getCheckpointDir()
        if configured_dir and not (
            current_dir and Folder(spark, configured_dir).holds(current_dir)
        ):
            context.setCheckpointDir(configured_dir)
        elif current_dir is None:
            context.setCheckpointDir(_local_scratch_dir(context.master))
        return context.getCheckpointDir()


def _local_scratch_dir(master: str) -> str:
    if not is_local(master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="holdfast-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
