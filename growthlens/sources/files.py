"""File utilities for any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Files:
    """Lists folders and reads and writes small text files, using the session's credentials."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(root).getFileSystem(hadoop_conf)
        self._own_folders: set[str] = set()

    def is_file(self, path: str) -> bool:
        """Return whether the path exists and is a file."""
        return self._system.isFile(self._path(path))

    def is_folder(self, path: str) -> bool:
        """Return whether the path exists and is a folder."""
        return self._system.isDirectory(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it doesn't exist."""
        if not self.is_folder(folder):
            return []
        statuses = self._system.listStatus(self._path(folder))
        return sorted(status.getPath().getName() for status in statuses)

    def read_text(self, path: str) -> str:
        """Read a small file into a string."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{path}.{uuid4().hex}.draft")
        target_path = self._path(path)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(path)

    def new_folder(self, parent: str) -> str:
        """Return a unique folder path under ``parent`` and track it for cleanup."""
        folder = f"{parent}/{uuid4().hex}"
        self._own_folders.add(folder)
        return folder

    def give_up(self, folder: str, but: str) -> None:
        """Exclude a folder from ``new_folder`` from cleanup, except for its subfolder ``but``."""
        self._own_folders.remove(folder)
        self._own_folders.add(f"{folder}/{but}")

    def discard_own_folders(self, keep: set[str]) -> None:
        """Delete the folders this client tracks for cleanup, except those in ``keep``."""
        for folder in self._own_folders - keep:
            self._system.delete(self._path(folder), True)
        self._own_folders &= keep
