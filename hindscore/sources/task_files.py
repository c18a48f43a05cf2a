"""Direct file access from Python tasks, for cases that Spark's table readers and writers do not support."""

import re
from urllib.parse import urlsplit

from pyarrow.fs import FileSystem, S3FileSystem
from pyspark.sql import SparkSession

from hindscore.sources.folder import Folder

# Maps Hadoop S3A config keys to PyArrow S3FileSystem options.
S3_SETTINGS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}


def _resolve_scheme(spark: SparkSession, folder: str) -> str:
    default_fs = spark._jsparkSession.sessionState().newHadoopConf().get("fs.defaultFS")
    return urlsplit(folder).scheme or urlsplit(default_fs).scheme


def tasks_can_open(spark: SparkSession, folder: str) -> bool:
    """Return whether ``storage_for_tasks`` supports the folder's URI scheme."""
    return _resolve_scheme(spark, folder) in ("file", "hdfs", "s3a")


def storage_for_tasks(spark: SparkSession, folder: str) -> tuple[FileSystem, str]:
    """Return a PyArrow filesystem and path for ``folder``, using Spark's Hadoop configuration.

    Raises ``ValueError`` for unsupported schemes.
    """
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    scheme = _resolve_scheme(spark, folder)
    if scheme in ("file", "hdfs"):
        return FileSystem.from_uri(Folder(spark, folder).uri)
    if scheme != "s3a":
        raise ValueError(
            f"tasks can open files on file, hdfs and s3a paths, but not at {folder}"
        )
    _, bucket, path, *_ = urlsplit(folder)
    values = (
        conf.get(f"fs.s3a.bucket.{bucket}.{key}") or conf.get(f"fs.s3a.{key}")
        for key in S3_SETTINGS
    )
    options = {
        option: value for option, value in zip(S3_SETTINGS.values(), values) if value
    }
    return S3FileSystem(**options), bucket + path.rstrip("/")


def path_in_storage(listed: str) -> str:
    """Convert a file URI listed by Spark to a ``storage_for_tasks`` path. S3 paths start with the bucket name."""
    return re.sub(r"\A(s3a://|[a-z]+:(//[^/]*)?)", "", listed)
