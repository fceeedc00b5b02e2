"""Directory listings and small marker files, using the same Hadoop FileSystem client as Spark."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Marker writes alternate between two files so that the last complete value survives an interrupted write.
_MARKER_SUFFIXES = ("", ".spare")


class SharedPath:
    """A path on HDFS, an object store or a mounted file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of this directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def data_files(self, reverse: bool = False) -> Iterator[SharedPath]:
        """Yield the files Spark would read at or below this path, in name order. Directories are listed lazily."""
        if self.is_file():
            yield self
            return
        for name in sorted(self.names(), reverse=reverse):
            if not name.startswith(("_", ".")):
                yield from SharedPath(self._spark, f"{self}/{name}").data_files(reverse)

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._system.getContentSummary(self._path).getLength()

    def parquet_columns(self) -> list[str] | None:
        """Return the column names from the Parquet footer, or None if the file cannot be read as Parquet."""
        parquet = self._spark._jvm.org.apache.parquet
        hadoop_conf = self._system.getConf()
        options = parquet.HadoopReadOptions.builder(hadoop_conf).build()
        try:
            input_file = parquet.hadoop.util.HadoopInputFile.fromPath(
                self._path, hadoop_conf
            )
            with closing(
                parquet.hadoop.ParquetFileReader.open(input_file, options)
            ) as reader:
                schema = reader.getFileMetaData().getSchema()
        except Py4JJavaError:
            return None
        return [schema.getFieldName(i) for i in range(schema.getFieldCount())]

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def remove(self) -> None:
        """Delete this path recursively. Use only for temporary tables that the caller created."""
        self._system.delete(self._path, True)

    def read_note(self) -> str:
        """Return the marker's last fully written text, or an empty string if there is none."""
        return self._latest_note()[1]

    def write_note(self, text: str) -> None:
        version = self._latest_note()[0] + 1
        with closing(
            self._system.create(self._path.suffix(_MARKER_SUFFIXES[version % 2]), True)
        ) as stream:
            stream.write(json.dumps([version, text]).encode())

    def _latest_note(self) -> list:
        return max(
            self._stored_note(self._path.suffix(suffix)) for suffix in _MARKER_SUFFIXES
        )

    def _stored_note(self, marker_path) -> list:
        if not self._system.exists(marker_path):
            return [-1, ""]
        with closing(self._system.open(marker_path)) as stream:
            payload = bytes(stream.readAllBytes())
        try:
            return json.loads(payload)
        except ValueError:
            return [-1, ""]
