"""Paths on any file system that Spark can access, such as HDFS or an object store."""

import re
import uuid
from contextlib import closing
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_GLOB_CHARACTERS = re.compile(r"([\\{}\[\]*?])")


@dataclass(frozen=True)
class SharedPath:
    """A path resolved using the Spark session's Hadoop configuration."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, since Spark readers treat all paths as globs."""
        return _GLOB_CHARACTERS.sub(r"\\\1", self.uri)

    @cached_property
    def hadoop_path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.uri)

    @cached_property
    def file_system(self):
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def absolute_uri(self) -> str:
        """The fully qualified URI, as the catalog resolves relative paths under its own folder."""
        return self.file_system.makeQualified(self.hadoop_path).toString()

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def is_file(self) -> bool:
        return self.file_system.isFile(self.hadoop_path)

    def modified_at(self) -> int:
        """Return the modification time in epoch milliseconds, or -1 if the path does not exist."""
        if not self.exists():
            return -1
        return self.file_system.getFileStatus(self.hadoop_path).getModificationTime()

    def names(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        entries = self.file_system.listStatus(self.hadoop_path)
        return sorted(entry.getPath().getName() for entry in entries)

    def partitions(self) -> list[str]:
        """Return the Hive-style partition names (``column=value``) in this folder."""
        return [name for name in self.names() if "=" in name]

    def read_text(self) -> str:
        with closing(self.file_system.open(self.hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_with(self, text: str) -> bool:
        """Atomically create a file containing ``text``. Return False if it already exists."""
        temp_path = SharedPath(self.spark, f"{self.uri}.{uuid.uuid4().hex}").hadoop_path
        with closing(self.file_system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if not self.exists() and self.file_system.rename(temp_path, self.hadoop_path):
            return True
        self.file_system.delete(temp_path, False)
        return False

    def read_parquet(self, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.pattern)

    def touch(self) -> None:
        """Create an empty file and its parent folders, unless the file already exists."""
        self.file_system.createNewFile(self.hadoop_path)
