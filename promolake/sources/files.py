"""Directory listing and marker file utilities for any Hadoop-compatible file system."""

import uuid
from collections.abc import Callable
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, SparkSession


def list_data_files(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively list the `path` (as a URI), `n_bytes` and `modified_at` of data files without opening them."""
    return spark.read.load(
        directory, "binaryFile", recursiveFileLookup=True
    ).selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_size AS n_bytes",
        "_metadata.file_modification_time AS modified_at",
    )


class HadoopFileSystem:
    """A wrapper around the Hadoop file system that contains `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.root: str = (
            self._system.makeQualified(self._path(root)).toString().rstrip("/")
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted names of a directory's entries, or an empty list if it doesn't exist."""
        if not self.exists(directory):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        )

    def matching(self, directory: str, pattern: str) -> list[str]:
        """Return the paths, relative to `directory`, that match a glob pattern such as `year=*/month=*`."""
        first, _, rest = pattern.partition("/")
        names = [name for name in self.names_in(directory) if fnmatchcase(name, first)]
        if not rest:
            return names
        return [
            f"{name}/{subpath}"
            for name in names
            for subpath in self.matching(f"{directory}/{name}", rest)
        ]

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a new text file atomically."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(path)

    def add_once(
        self,
        target_dir: str,
        staging_dir: str,
        write: Callable[[str], None],
        pattern: str,
    ) -> None:
        """Add the files produced by `write` to `target_dir`. Idempotent for a given `staging_dir`.

        The first write attempt to complete is committed, and its files that match `pattern` are moved to the target.
        """
        commit_marker = f"{staging_dir}/chosen"
        if not self.exists(commit_marker):
            attempt_id = uuid.uuid4().hex
            write(f"{staging_dir}/{attempt_id}")
            self.create_text(commit_marker, attempt_id)
        attempt_dir = f"{staging_dir}/{self.read_text(commit_marker)}"
        self.create_folder(target_dir)
        for name in self.matching(attempt_dir, pattern):
            target_path = self._path(f"{target_dir}/{name}")
            self._system.mkdirs(target_path.getParent())
            if not self._system.rename(
                self._path(f"{attempt_dir}/{name}"), target_path
            ):
                raise OSError(
                    f"Could not move {name} from {attempt_dir} to {target_dir}"
                )

    def create_folder(self, directory: str) -> None:
        self._system.mkdirs(self._path(directory))

    def create_temporary_folder(self, prefix: str) -> str:
        """Create a uniquely named directory under the root. It is deleted when the application exits."""
        temp_dir = f"{self.root}/{prefix}{uuid.uuid4().hex}"
        self.create_folder(temp_dir)
        self._system.deleteOnExit(self._path(temp_dir))
        return temp_dir
