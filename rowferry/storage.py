"""File listing, metadata file I/O and renames on any file system that Spark can write to.

Only metadata goes through this module. Rows are always read and written by Spark tasks.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Hadoop writes a hidden .crc sidecar for every file on a mounted share. Downstream consumers do
# not need them, and they double the file count. Only the file:// scheme is affected.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# By default, a file stream skips files more than a week older than the newest one it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

_MAX_THREADS = 64


def escape_glob(path: str) -> str:
    """Escape a path so that Spark does not interpret it as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A directory on a mounted share, HDFS or an object store. All names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        for key, value in NO_CHECKSUM_OPTIONS.items():
            hadoop_conf.set(key, value)
        root = self._path_class(str(path))
        self._fs = root.getFileSystem(hadoop_conf)
        self.uri: str = self._fs.makeQualified(root).toString().rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.uri}/{name}" if name else self.uri

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._resolve(name))

    def size(self, name: str) -> int:
        return self._fs.getFileStatus(self._resolve(name)).getLen()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        statuses = self._fs.globStatus(
            self._path_class(f"{escape_glob(self.uri)}/{pattern}")
        )
        return sorted(
            status.getPath().toString()[len(self.uri) + 1 :]
            for status in statuses or ()
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, raising `FileExistsError` if it already exists."""
        temp_path = posixpath.join(
            posixpath.dirname(name), f".draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(self._resolve(temp_path), False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        self._rename(temp_path, name)

    def move(self, moves: Mapping[str, str]) -> None:
        """Rename each source to its target, creating parent directories and never overwriting."""
        parents = {posixpath.dirname(target) for target in moves.values()}
        _parallel_for_each(
            lambda parent: self._fs.mkdirs(self._resolve(parent)),
            parents,
            per_thread=16,
        )
        _parallel_for_each(
            lambda source: self._rename(source, moves[source]), moves, per_thread=250
        )

    def finish_moving(self, moves: Mapping[str, str]) -> None:
        """Complete any renames still pending from an earlier `move`.

        On an object store, an interrupted rename can leave a complete file at both paths.
        """
        pending_moves = {}

        def collect_if_pending(source: str) -> None:
            target = moves[source]
            if self.exists(source):
                if not self.exists(target) or self.size(target) != self.size(source):
                    pending_moves[source] = target

        _parallel_for_each(collect_if_pending, moves, per_thread=250)
        self.move(pending_moves)

    @contextmanager
    def working_subfolder(self, parent: str = "") -> Iterator[str]:
        """Yield a unique temporary subdirectory path and delete it if the block succeeds.

        This is the only place where the library deletes anything. The directory is kept on
        failure because a later run may need to finish publishing from it.
        """
        temp_dir = posixpath.join(parent, uuid.uuid4().hex)
        yield temp_dir
        self._fs.delete(self._resolve(temp_dir), True)

    def _resolve(self, name: str):
        return self._path_class(self.path(name))

    def _rename(self, source: str, target: str) -> None:
        target_path = self._resolve(target)
        if self._fs.exists(target_path):
            raise FileExistsError(self.path(target))
        if not self._fs.rename(self._resolve(source), target_path):
            raise OSError(
                f"could not rename {self.path(source)} to {self.path(target)}"
            )


def _parallel_for_each(
    func: Callable[[str], object], names: Collection[str], per_thread: int
) -> None:
    """Call `func` on each name. Threads hide storage latency, but each needs a JVM connection."""
    num_threads = min(_MAX_THREADS, 1 + len(names) // per_thread)
    with ThreadPoolExecutor(num_threads) as pool:
        list((pool.map if num_threads > 1 else map)(func, names))
