"""Path utilities and I/O for small control files on any Spark-supported file system.

PySpark has no file system API, so this module, and only this one, calls the Hadoop API through the JVM.
It only deletes paths created by the current process.
"""

import uuid

from pyspark.sql import SparkSession

# Fully qualified paths of the folders created by this process.
_own: set[str] = set()


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` qualified with the scheme and working directory that Spark would use."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_exists(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` does not exist, so that a mistyped path is not treated as empty input."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{path} does not exist")


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names directly under ``path``, or ``[]`` if it is missing. Not intended for data folders."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def register_owned_folders(*folders: str) -> None:
    """Register new, fully qualified ``folders`` as owned by this process, allowing ``discard`` to delete them."""
    _own.update(folders)


def discard(spark: SparkSession, path: str) -> bool:
    """Delete the qualified ``path`` if it is an owned folder or a direct child of one. Otherwise return False."""
    if path not in _own and path.rpartition("/")[0] not in _own:
        return False
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path) and not fs.delete(hadoop_path, True):
        raise OSError(f"could not remove {path}")
    _own.discard(path)
    return True


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not already exist."""
    (fs, source_path), (_, target_path) = _get_fs_and_path(
        spark, source
    ), _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(
            f"could not move {source} to {target}; is another writer at work?"
        )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a small file, overwriting it if it exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file by writing and renaming a temporary file, so readers never see a partial write."""
    fs, target_path = _get_fs_and_path(spark, path)
    temp_suffix = f".draft-{uuid.uuid4().hex}"
    write_file(spark, path + temp_suffix, content)
    if fs.exists(target_path) or not fs.rename(
        target_path.suffix(temp_suffix), target_path
    ):
        raise OSError(f"could not create {path}; is another writer at work?")
