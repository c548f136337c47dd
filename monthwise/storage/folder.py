"""Table storage in a directory on any file system that Spark can write to."""

import json
import logging
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any, Self

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

SCHEMA_METADATA_FILE = "_schema.json"
OUTPUT_REGISTRY = "_outputs"
SMALL_ROW_GROUP_BYTES = 16 << 20


@dataclass(frozen=True)
class Folder:
    """Reads and writes named tables and their JSON metadata files under a base path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Self:
        return type(self)(self.spark, f"{self.path}/{name}")

    def save(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        large_rows: bool = False,
    ) -> DataFrame:
        """Write or overwrite a Parquet table and return a DataFrame that reads from it.

        The schema file is written last and serves as the commit marker. Set ``large_rows`` for data such as
        serialized forests. It uses small row groups, because Spark decodes up to thousands of a group's rows at once.
        """
        writer = create_overwrite_writer(rows).partitionBy(*partition_by)
        if large_rows:
            writer = writer.option("parquet.block.size", SMALL_ROW_GROUP_BYTES)
        writer.parquet(self.claim(name))
        table_folder = self / name
        table_folder.write_note(SCHEMA_METADATA_FILE, rows.schema.jsonValue())
        return table_folder._read(rows.schema)

    def claim(self, name: str) -> str:
        """Register an output and return its path, which is then safe to overwrite.

        Raises ``FileExistsError`` if the path exists but is not in the folder's output registry,
        so a rerun can only overwrite the outputs of previous runs.
        """
        if name in ("", ".", "..") or "/" in name:
            raise ValueError(f"an output needs a plain name, not {name!r}")
        if not self._exists(f"{OUTPUT_REGISTRY}/{name}"):
            if self._exists(name):
                raise FileExistsError(
                    f"{self.path}/{name} isn't an earlier output and won't be replaced"
                )
            self.write_note(f"{OUTPUT_REGISTRY}/{name}", name)
        return (self / name).path

    def load(self, name: str) -> DataFrame:
        """Read a table with its saved schema. Raises ``FileNotFoundError`` if it is missing or partially written."""
        return (self / name)._read(self.schema_of(name))

    def schema_of(self, name: str) -> StructType:
        """Return the schema of a committed table."""
        schema_json = (self / name).read_note(SCHEMA_METADATA_FILE)
        if schema_json is None:
            raise FileNotFoundError(f"{self.path} holds no complete table '{name}'")
        return StructType.fromJson(schema_json)

    def has(self, name: str) -> bool:
        """Return whether a committed table with this name exists."""
        return (self / name).read_note(SCHEMA_METADATA_FILE) is not None

    def names(self, pattern: str = "[^_]*") -> list[str]:
        """Return the sorted entry names matching a glob pattern. The default skips underscore-prefixed metadata."""
        file_system, path = self._locate(pattern)
        return sorted(
            entry.getPath().getName() for entry in file_system.globStatus(path) or ()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, which tasks on any executor can resolve."""
        file_system, path = self._locate()
        return file_system.makeQualified(path).toUri().toASCIIString().rstrip("/")

    def uri_path(self) -> str:
        """Return the absolute path, percent-encoded to match the file URIs that Spark reports."""
        file_system, path = self._locate()
        return file_system.makeQualified(path).toUri().getRawPath().rstrip("/")

    def modified_at(self) -> int:
        """Return the modification time of this path in epoch milliseconds."""
        file_system, path = self._locate()
        return file_system.getFileStatus(path).getModificationTime()

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        file_system, path = self._locate()
        return file_system.getFileStatus(path).isFile()

    def size(self) -> int:
        """Return the total size in bytes of the file or directory at this path."""
        file_system, path = self._locate()
        return file_system.getContentSummary(path).getLength()

    def write_note(self, name: str, content: Any) -> None:
        """Write a small JSON metadata file."""
        file_system, path = self._locate(name)
        stream = file_system.create(path, True)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()

    def read_note(self, name: str) -> Any:
        """Read a small JSON metadata file. Return None if it is missing or truncated."""
        file_system, path = self._locate(name)
        if not file_system.exists(path):
            return None
        stream = file_system.open(path)
        try:
            return json.loads(stream.readAllBytes())
        except json.JSONDecodeError:
            return None
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() != "ChecksumException":
                raise
            return None
        finally:
            stream.close()

    def _read(self, schema: StructType) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(self.path)
        if df.columns == schema.names:
            return df
        return df.select(*[f"`{name.replace('`', '``')}`" for name in schema.names])

    def _exists(self, name: str) -> bool:
        file_system, path = self._locate(name)
        return file_system.exists(path)

    def _locate(self, name: str = ".") -> tuple[Any, Any]:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def create_overwrite_writer(rows: DataFrame) -> DataFrameWriter:
    """Create a writer for a registered output that overwrites all partitions, regardless of the session's mode."""
    return rows.write.mode("overwrite").option("partitionOverwriteMode", "static")


def get_shared_root(spark: SparkSession) -> str:
    """The folder that all machines share, as named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="monthwise-"))
    return sc.getCheckpointDir()


def get_output_folder(spark: SparkSession, output_dir: str | None) -> Folder:
    """Return a job's output folder: ``output_dir`` if given, otherwise a new directory under the shared root."""
    if output_dir is None:
        output_dir = f"{get_shared_root(spark)}/monthwise-run-{uuid.uuid4().hex}"
        log.info("writing results to %s", output_dir)
    return Folder(spark, str(output_dir))


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a temporary table under the shared root, deleted when the application exits.

    Unlike caching, this truncates the lineage and survives executor loss.
    """
    temp_folder = _write_scratch(rows)
    file_system, path = temp_folder._locate()
    file_system.deleteOnExit(path)
    return temp_folder._read(rows.schema)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the table when the ``with`` block exits."""
    temp_folder = _write_scratch(rows)
    try:
        yield temp_folder._read(rows.schema)
    finally:
        file_system, path = temp_folder._locate()
        file_system.delete(path, True)


def _write_scratch(rows: DataFrame) -> Folder:
    """Write to a new temporary directory. The path must not already exist, so it is safe to delete later."""
    temp_folder = (
        Folder(rows.sparkSession, get_shared_root(rows.sparkSession))
        / f"monthwise-scratch-{uuid.uuid4().hex}"
    )
    rows.write.parquet(temp_folder.path, mode="errorifexists")
    return temp_folder
