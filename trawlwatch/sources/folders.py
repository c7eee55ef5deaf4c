"""Folder operations on any Hadoop-compatible file system: local disk, HDFS or an object store."""

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _resolved(self):
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        return hadoop_path.getFileSystem(hadoop_conf), hadoop_path

    def qualified_path(self) -> str:
        """Return the absolute path with its scheme, so it is unambiguous across hosts and clients."""
        file_system, hadoop_path = self._resolved()
        return file_system.makeQualified(hadoop_path).toString()

    def exists(self) -> bool:
        file_system, hadoop_path = self._resolved()
        return file_system.exists(hadoop_path)

    def names(self) -> list[str]:
        """Return sorted file and subfolder names, or an empty list if this folder is missing."""
        file_system, hadoop_path = self._resolved()
        if not file_system.exists(hadoop_path):
            return []
        return sorted(
            entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
        )

    def partition_values(self, column: str) -> list[str]:
        """Return the partition values of the ``column=value`` subfolders."""
        prefix = f"{column}="
        return [
            name.removeprefix(prefix)
            for name in self.names()
            if name.startswith(prefix)
        ]

    def create(self) -> None:
        file_system, hadoop_path = self._resolved()
        file_system.mkdirs(hadoop_path)

    def move_to(self, target: "Folder") -> None:
        file_system, hadoop_path = self._resolved()
        if not file_system.rename(hadoop_path, target._resolved()[1]):
            raise OSError(f"could not move {self.path} to {target.path}")

    def new_folder(self, prefix: str) -> "OwnFolder":
        """Create a uniquely named subfolder."""
        subfolder = OwnFolder(self.spark, (self / f"{prefix}{uuid.uuid4().hex}").path)
        subfolder.create()
        return subfolder


class OwnFolder(Folder):
    """A folder created by this application. These are the only folders the library deletes."""

    def remove(self) -> None:
        file_system, hadoop_path = self._resolved()
        file_system.cancelDeleteOnExit(hadoop_path)
        file_system.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        file_system, hadoop_path = self._resolved()
        file_system.deleteOnExit(hadoop_path)
