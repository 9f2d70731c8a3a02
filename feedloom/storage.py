"""Path utilities for any file system Spark writes to: HDFS, an object store or a local disk."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

COMPLETION_MARKER = "_SUCCESS"


@dataclass(frozen=True)
class Location:
    """A path that is resolved through the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rsplit("/", 1)[-1]

    @property
    def parent(self) -> "Location":
        return Location(self.spark, self.path.rstrip("/").rsplit("/", 1)[0])

    def uri(self) -> str:
        """Return the fully qualified URI. A catalog would resolve a relative path against its warehouse directory."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_file(self) -> bool:
        file_system, path = self._resolve()
        return file_system.isFile(path)

    def is_complete(self) -> bool:
        """Return whether a Spark write to this folder was committed."""
        return (self / COMPLETION_MARKER).exists()

    def matches(self) -> list["Location"]:
        """Expand this path as a glob pattern and return the matching locations."""
        return [
            Location(self.spark, status.getPath().toString()) for status in self._glob()
        ]

    def count_matches(self) -> int:
        """Count the glob matches without fetching each one from the JVM."""
        return len(self._glob())

    def make_folder(self) -> "Location":
        file_system, path = self._resolve()
        file_system.mkdirs(path)
        return self

    def touch(self) -> None:
        file_system, path = self._resolve()
        file_system.createNewFile(path)

    def move_to(self, target: "Location") -> None:
        file_system, path = self._resolve()
        if not file_system.rename(path, target._resolve()[1]):
            raise OSError(f"could not move {self.path} to {target.path}")

    def _glob(self):
        file_system, path = self._resolve()
        return file_system.globStatus(path) or []

    def _resolve(self):
        """Return the Hadoop `FileSystem` and `Path` from the JVM, since PySpark has no public API for them."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return (
            path.getFileSystem(
                self.spark._jsparkSession.sessionState().newHadoopConf()
            ),
            path,
        )


class OwnFolder:
    """A folder created by the current run. These are the only folders the library deletes."""

    def __init__(self, location: Location):
        if location.exists():
            raise FileExistsError(location.path)
        self.location = location.make_folder()

    @classmethod
    def reserve(cls, location: Location) -> "OwnFolder":
        """Take ownership of an unused path without leaving a folder there, so it can be the target of a rename."""
        folder = cls(location)
        folder.remove()
        return folder

    def remove(self) -> None:
        file_system, path = self.location._resolve()
        file_system.delete(path, True)
