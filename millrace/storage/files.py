"""List and move files and manage markers via the session's Hadoop file systems. No table data is read or written."""

import json
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import islice
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

_MOVES_AT_A_TIME = 16
_MOVES_PLANNED_AT_A_TIME = 1024

_owned_folders: set[str] = set()


def _get_hadoop_path_class(spark: SparkSession) -> Any:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")


def _resolve_path(spark: SparkSession, uri: str) -> tuple[Any, Any]:
    """Return the Hadoop file system and path for a URI, using the same configuration as Spark's readers and writers."""
    path = _get_hadoop_path_class(spark)(uri)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def join(uri: str, *names: str) -> str:
    """Append path segments to a URI."""
    return "/".join([uri.rstrip("/"), *names])


def get_basename(uri: str) -> str:
    """Return the last path segment of a URI."""
    return uri.rstrip("/").rpartition("/")[2]


def exists(spark: SparkSession, uri: str) -> bool:
    """Return whether a file or folder exists at ``uri``."""
    system, path = _resolve_path(spark, uri)
    return system.exists(path)


def is_file(spark: SparkSession, uri: str) -> bool:
    """Return whether ``uri`` is an existing file rather than a folder."""
    system, path = _resolve_path(spark, uri)
    return system.isFile(path)


def size(spark: SparkSession, uri: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    system, path = _resolve_path(spark, uri)
    return system.getContentSummary(path).getLength()


def _is_visible(name: str) -> bool:
    return not name.startswith(("_", "."))


def children(spark: SparkSession, uri: str) -> list[str]:
    """Return the sorted names in a folder, excluding hidden ones that Spark skips. A missing folder counts as empty."""
    return sorted(_iter_visible_names(spark, uri))


def find_any_child(spark: SparkSession, uri: str) -> str | None:
    """Return one of a folder's `children` without fetching them all, or None if it has none."""
    return next(_iter_visible_names(spark, uri), None)


def _iter_visible_names(spark: SparkSession, uri: str) -> Iterator[str]:
    system, path = _resolve_path(spark, uri)
    statuses = system.listStatus(path) if system.exists(path) else []
    return filter(_is_visible, (status.getPath().getName() for status in statuses))


def read_bytes(spark: SparkSession, uri: str) -> bytes:
    """Read a small file into memory."""
    system, path = _resolve_path(spark, uri)
    stream = system.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, uri: str, content: bytes) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    temp_uri = join(uri.rpartition("/")[0], f".{uuid4().hex}.draft")
    system, path = _resolve_path(spark, temp_uri)
    stream = system.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    rename(spark, temp_uri, uri)


def read_marker(spark: SparkSession, uri: str) -> dict | None:
    """Parse a JSON marker file, or return None if it does not exist."""
    return json.loads(read_bytes(spark, uri)) if exists(spark, uri) else None


def write_marker(spark: SparkSession, uri: str, content: dict | None = None) -> None:
    """Create a small JSON marker file atomically."""
    write_bytes(spark, uri, json.dumps(content or {}).encode())


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target must not already exist."""
    system, path = _resolve_path(spark, source)
    _rename(system, path, _resolve_path(spark, target)[1])


def _rename(system: Any, source: Any, target: Any) -> None:
    if system.exists(target):
        raise FileExistsError(target.toString())
    system.mkdirs(target.getParent())
    if not system.rename(source, target):
        raise OSError(f"could not rename {source.toString()} to {target.toString()}")


def move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move data files from ``source`` to ``target``, preserving relative paths. New subfolders are moved as a whole.

    A retry after a failure moves the remaining files. Object stores implement a move as copy then delete, so a failure
    can leave a file in both locations; files that already exist in the target are skipped.
    """
    system, source_root = _resolve_path(spark, source)
    path_class = _get_hadoop_path_class(spark)

    def plan_moves(folder: Any, destination: str) -> Iterator[tuple[Any, Any]]:
        for name, status in _iter_visible_entries(system, folder):
            target_path = path_class(join(destination, name))
            if not system.exists(target_path):
                yield status.getPath(), target_path
            elif status.isDirectory():
                yield from plan_moves(status.getPath(), join(destination, name))

    _move_all(system, plan_moves(source_root, target))


def flatten(spark: SparkSession, source: str, target: str) -> None:
    """Move all data files under ``source`` directly into ``target``, adding a numeric prefix to avoid collisions."""
    system, source_root = _resolve_path(spark, source)
    path_class = _get_hadoop_path_class(spark)
    indexed_files = enumerate(_walk_data_files(system, source_root))
    _move_all(
        system,
        (
            (path, path_class(join(target, f"{index:06d}-{name}")))
            for index, (name, path) in indexed_files
        ),
    )


def _move_all(system: Any, moves: Iterator[tuple[Any, Any]]) -> None:
    with ThreadPoolExecutor(_MOVES_AT_A_TIME) as pool:
        while batch := list(islice(moves, _MOVES_PLANNED_AT_A_TIME)):
            list(pool.map(lambda move: _rename(system, *move), batch))


def _walk_data_files(system: Any, folder: Any) -> Iterator[tuple[str, Any]]:
    """Recursively yield the name and path of every data file under a folder."""
    for name, status in _iter_visible_entries(system, folder):
        yield from (
            _walk_data_files(system, status.getPath())
            if status.isDirectory()
            else [(name, status.getPath())]
        )


def _iter_visible_entries(system: Any, folder: Any) -> Iterator[tuple[str, Any]]:
    entries = (
        (status.getPath().getName(), status) for status in system.listStatus(folder)
    )
    return ((name, status) for name, status in entries if _is_visible(name))


def create_owned_folder(
    spark: SparkSession, uri: str, remove_at_exit: bool = False
) -> bool:
    """Create a folder that `remove_owned_folder` may delete. If it exists, return False without taking ownership."""
    system, path = _resolve_path(spark, uri)
    if system.exists(path):
        return False
    if not system.mkdirs(path):
        raise OSError(f"could not create {uri}")
    _owned_folders.add(uri)
    if remove_at_exit:
        system.deleteOnExit(path)
    return True


def create_unique_owned_folder(
    spark: SparkSession, parent: str, label: str, remove_at_exit: bool = False
) -> str:
    """Create a uniquely named folder under ``parent`` and return its URI."""
    uri = join(parent, f"{label}-{uuid4().hex[:16]}")
    create_owned_folder(spark, uri, remove_at_exit)
    return uri


def remove_owned_folder(spark: SparkSession, uri: str) -> bool:
    """Delete a folder if this process created it, returning True if deleted. This is the library's only delete API."""
    if uri not in _owned_folders:
        return False
    system, path = _resolve_path(spark, uri)
    system.delete(path, True)
    _owned_folders.discard(uri)
    return True
