"""Directory operations for Hadoop-compatible file systems.

Every output is written to a hidden staging directory and then renamed, so readers never see partial
output and a failed job leaves the previous output intact. This requires atomic directory renames,
as Structured Streaming checkpoints do, and a single writer per output at a time.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

_OUTPUT_FILE_PREFIXES = ("part-", "_", ".")
_GLOB_CHARACTER = re.compile(r"[*?\[\]{}\\]")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether a path is an existing directory."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def find_first_existing_path(spark: SparkSession, paths: str | Sequence[str]) -> str:
    """Return the first candidate path or glob pattern that matches a file or directory."""
    candidates = [paths] if isinstance(paths, str) else list(paths)
    for path in candidates:
        fs, hadoop_path = _resolve(spark, path)
        if fs.globStatus(hadoop_path):
            return path
    raise FileNotFoundError(f"None of the input paths exists: {', '.join(candidates)}")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it is missing."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def list_suffixes(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Return the names of direct children that start with ``prefix``, with the prefix removed."""
    fs, pattern = _resolve(spark, _GLOB_CHARACTER.sub(r"\\\g<0>", path) + f"/{prefix}*")
    statuses = fs.globStatus(pattern) or ()
    return [status.getPath().getName().removeprefix(prefix) for status in statuses]


def list_partition_numbers(spark: SparkSession, path: str, label: str) -> list[int]:
    """Return the partition values of the ``label=N`` subdirectories in ascending order."""
    return sorted(map(int, list_suffixes(spark, path, f"{label}=")))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with its scheme and authority so it resolves the same way on every node."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, which must not already exist."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory tree, or 0 if it is missing."""
    fs, hadoop_path = _resolve(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def glob_size_in_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size of all files and directories matching a path or glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return sum(
        (
            status.getLen()
            if status.isFile()
            else fs.getContentSummary(status.getPath()).getLength()
        )
        for status in fs.globStatus(hadoop_path) or ()
    )


class ManagedDirectory:
    """A uniquely named directory owned by this run. Only managed directories are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"

    def rename(self, target: str) -> None:
        """Rename the directory to ``target``, which must not already exist."""
        _rename(self._spark, self.path, target)
        self.path = target

    def remove(self, subpath: str = "") -> None:
        """Delete the directory, or a subpath within it, immediately."""
        fs, hadoop_path = _resolve(self._spark, f"{self.path}/{subpath}")
        fs.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        fs, hadoop_path = _resolve(self._spark, self.path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)


@contextmanager
def creating(spark: SparkSession, target: str) -> Iterator[ManagedDirectory]:
    """Yield a hidden staging directory and rename it to ``target`` if the block succeeds."""
    parent, _ = _parent_and_name(spark, target)
    staging = ManagedDirectory(spark, parent, "_staging")
    try:
        yield staging
        staging.rename(target)
    except BaseException:
        staging.remove()
        raise


@contextmanager
def replacing(spark: SparkSession, target: str) -> Iterator[ManagedDirectory]:
    """Like ``creating``, but overwrite any previous output at ``target``.

    The previous output is archived in a sibling ``_replaced-<name>-<id>`` directory, which Spark
    readers ignore. A target containing unrelated files is rejected. If the job is killed between
    the two renames, ``current`` still finds the previous output and the next run restores it.
    """
    _recover_replacement(spark, target)
    if not _is_output_or_empty(spark, target):
        raise FileExistsError(f"{target} holds files that are not an earlier output")
    try:
        with creating(spark, target) as staging:
            yield staging
            if exists(spark, target):
                _rename(spark, target, _get_backup_path(spark, target))
    finally:
        _recover_replacement(spark, target)


def current(spark: SparkSession, path: str) -> str:
    """Return the path to read: ``path``, or its backup if an overwrite was interrupted."""
    if exists(spark, path) or not exists(
        spark, backup_path := _get_backup_path(spark, path)
    ):
        return path
    return backup_path


class TableDirectoryManager:
    """Commits new directories to a table and retires superseded ones."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._made: dict[str, ManagedDirectory] = {}

    @contextmanager
    def creating(self, name: str) -> Iterator[ManagedDirectory]:
        """Yield a hidden staging directory and commit it to the table if the block succeeds."""
        with creating(self._spark, f"{self._path}/{name}") as directory:
            yield directory
        self._made[name] = directory

    def retire(self, name: str, subpath: str = "") -> None:
        """Remove a directory, or a subpath within it, from the table.

        Data written by this instance is deleted. Older data is archived under ``_replaced``, which
        readers ignore.
        """
        if name in self._made:
            (self._made[name] if subpath else self._made.pop(name)).remove(subpath)
            return
        fs, archive_dir = _resolve(self._spark, f"{self._path}/_replaced")
        fs.mkdirs(archive_dir)
        archive_path = f"{self._path}/_replaced/{name}-{subpath}-{uuid.uuid4().hex}"
        _rename(self._spark, f"{self._path}/{name}/{subpath}", archive_path)


def _is_output_or_empty(spark: SparkSession, path: str) -> bool:
    if exists(spark, f"{path}/_SUCCESS"):
        return True
    return all(
        name.startswith(_OUTPUT_FILE_PREFIXES) for name in list_names(spark, path)
    )


def _get_backup_path(spark: SparkSession, path: str) -> str:
    parent, name = _parent_and_name(spark, path)
    return f"{parent}/_previous-{name}"


def _recover_replacement(spark: SparkSession, target: str) -> None:
    """Restore the backup if the new output was not committed; otherwise archive the backup."""
    if exists(spark, backup_path := _get_backup_path(spark, target)):
        parent, name = _parent_and_name(spark, target)
        archive_path = f"{parent}/_replaced-{name}-{uuid.uuid4().hex}"
        _rename(spark, backup_path, archive_path if exists(spark, target) else target)


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, destination = _resolve(spark, target)
    if fs.exists(destination):
        raise FileExistsError(f"{target} was written by another job")
    if not fs.rename(_resolve(spark, source)[1], destination):
        raise OSError(f"Could not rename {source} to {target}")


def _parent_and_name(spark: SparkSession, path: str) -> tuple[str, str]:
    fs, hadoop_path = _resolve(spark, path)
    qualified_path = fs.makeQualified(hadoop_path)
    return qualified_path.getParent().toString(), qualified_path.getName()


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
