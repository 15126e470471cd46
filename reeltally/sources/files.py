"""File utilities built on the Hadoop FileSystem API, so they work on any storage that Spark can write to."""

import itertools
import uuid

from pyspark.sql import SparkSession

# Without Hadoop's native library, a "chmod" process is spawned for each local file and again for its checksum file.
_LOCAL_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def _path_class(spark: SparkSession):
    """Return Hadoop's ``Path`` class. The fully qualified name resolves in one JVM call instead of one per package."""
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _path_class(spark)(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_local(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is on the local filesystem rather than in a distributed or object store."""
    return _get_fs_and_path(spark, path)[0].getUri().getScheme() == "file"


def write_options(spark: SparkSession, path: str) -> dict[str, str]:
    """Return Hadoop options that reduce the per-file overhead of writing to ``path``."""
    return dict(_LOCAL_OPTIONS) if is_local(spark, path) else {}


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's immediate children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Return the values of the ``column=value`` directories directly under ``path``, sorted lexicographically."""
    prefix = f"{column}="
    return [
        name.removeprefix(prefix)
        for name in list_children(spark, path)
        if name.startswith(prefix)
    ]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents. An empty directory also serves as an atomic marker."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")


def setting(
    spark: SparkSession, folder: str, name: str, initial: str | None = None
) -> str | None:
    """Return the value of the ``name=value`` marker in ``folder``. If missing, create it from ``initial`` if given."""
    for value in list_partition_values(spark, folder, name):
        return value
    if initial is not None:
        make_folder(spark, f"{folder}/{name}={initial}")
    return initial


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename the directory ``source`` to ``target``, which must not already exist."""
    fs, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"cannot move {source} to {target}")


def swap_in(
    spark: SparkSession, source: str, target: str, depth: int, replaced: str
) -> None:
    """Move partition directories, nested ``depth`` levels deep, from ``source`` to the same paths under ``target``.

    Conflicting leaf partitions in ``target`` are first moved to numbered directories under ``replaced``.
    """
    fs = _get_fs_and_path(spark, target)[0]
    path_cls = _path_class(spark)
    backup_ids = itertools.count()

    def rename(src, dst) -> None:
        if not fs.rename(src, dst):
            raise OSError(f"cannot move {src} to {dst}")

    def move_partitions(parent_parts: tuple[str, ...]) -> None:
        for status in fs.listStatus(path_cls("/".join([source, *parent_parts]))):
            staged_path = status.getPath()
            child_parts = (*parent_parts, staged_path.getName())
            if "=" not in child_parts[-1]:
                continue
            target_path = path_cls("/".join([target, *child_parts]))
            if fs.exists(target_path):
                if len(child_parts) < depth:
                    move_partitions(child_parts)
                    continue
                if (backup_id := next(backup_ids)) == 0:
                    make_folder(spark, replaced)
                rename(target_path, path_cls(f"{replaced}/{backup_id}"))
            rename(staged_path, target_path)

    move_partitions(())


class ScratchFolder:
    """A newly created, uniquely named temporary directory. These are the only paths the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        self.name = uuid.uuid4().hex
        self.path = f"{parent}/{self.name}"
        self._store, self._location = _get_fs_and_path(spark, self.path)
        make_folder(spark, self.path)

    def discard(self) -> None:
        """Delete the directory and its contents."""
        self._store.delete(self._location, True)
