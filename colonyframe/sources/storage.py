"""Object-store and shared-mount access with the same reads and writes.

Every reader and writer here takes a URI, so the same job runs on a shared mount (``file:``) or an
S3-compatible store (``s3a://bucket/prefix``). Connection settings are options, never constants:
``storage_options`` builds the Hadoop ``fs.s3a.*`` map (endpoint, path-style access, timeouts,
listing page size) and credentials come from the standard provider chain (environment variables,
instance profile), never from code. Hadoop's S3A lister pages through keys (``fs.s3a.paging.maximum``
per request), so listings are not capped at 1,000 keys.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colonyframe.functions import paths
from colonyframe.session import checkpoint_dir, ship_package
from colonyframe.sinks.files import resolve, write_keyed_files

_CONF_PREFIX = "spark.colonyframe.store."
_READ_BYTES = 1 << 20


def storage_options(endpoint: str | None = None, path_style: bool = True,
                    connection_timeout_ms: int = 200_000, request_timeout_ms: int = 60_000,
                    max_attempts: int = 10, page_size: int = 1000, ssl: bool | None = None
                    ) -> dict[str, str]:
    """Hadoop S3A options for an S3-compatible endpoint; they hold for Spark's readers,
    the keyed file sink and the lister alike."""
    opts = {
        "fs.s3a.path.style.access": str(path_style).lower(),
        "fs.s3a.connection.timeout": str(connection_timeout_ms),
        "fs.s3a.connection.request.timeout": str(request_timeout_ms),
        "fs.s3a.attempts.maximum": str(max_attempts),
        "fs.s3a.paging.maximum": str(page_size),
        "fs.s3a.aws.credentials.provider":
            "software.amazon.awssdk.auth.credentials.DefaultCredentialsProvider",
    }
    if endpoint:
        opts["fs.s3a.endpoint"] = endpoint
        if ssl is None:
            ssl = endpoint.startswith("https")
    if ssl is not None:
        opts["fs.s3a.connection.ssl.enabled"] = str(ssl).lower()
    return opts


def options_from_conf(spark: SparkSession) -> dict[str, str]:
    """Store options set on the session as ``spark.colonyframe.store.<hadoop key>``."""
    conf = spark.sparkContext.getConf().getAll()
    return {k[len(_CONF_PREFIX):]: v for k, v in conf if k.startswith(_CONF_PREFIX)}


def list_keys(spark: SparkSession, root: str, options: dict[str, str] | None = None) -> DataFrame:
    """``key`` of every file under ``root``, relative to it; no rows if ``root`` does not exist.

    Spark's file index hides names starting with '_' or '.', so folders are listed with ``pyarrow.fs``: level
    by level, the folders of each dealt over the executors. The driver never holds their contents.
    """
    ship_package(spark)
    checkpoint_dir(spark)

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = resolve(root, options)
        base = base.rstrip("/")
        for batch in batches:
            for folder in batch.column(0).to_pylist():
                infos = fs.get_file_info(pafs.FileSelector(f"{base}/{folder}".rstrip("/"), allow_not_found=True))
                yield pa.RecordBatch.from_arrays([pa.array([i.path[len(base) + 1:] for i in infos], pa.string()),
                                                  pa.array([i.type == pafs.FileType.Directory for i in infos], pa.bool_())],
                                                 ["key", "is_folder"])

    level, found = spark.createDataFrame([("",)], "key string"), []
    while not found or not level.isEmpty():
        listed = level.mapInArrow(entries, "key string, is_folder boolean").checkpoint()
        found.append(listed.where("not is_folder").select("key"))
        level = listed.where("is_folder").select("key").repartition("key")
    return reduce(DataFrame.union, found)


def read_store(spark: SparkSession, root: str, options: dict[str, str] | None = None) -> DataFrame:
    """``key, length, content`` of every file under ``root``, hidden ones included. One large folder is read
    by many tasks, each holding small files of ``_READ_BYTES`` together, or one large file."""
    def rows(keys: list[str], contents: list[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"key": keys, "length": [len(c) for c in contents], "content": contents})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = resolve(root, options)
        for batch in batches:
            keys, contents, size = [], [], 0
            for key in batch.column(0).to_pylist():
                with fs.open_input_stream(f"{base.rstrip('/')}/{key}") as f:
                    content = f.read()
                if keys and size + len(content) > _READ_BYTES:
                    yield rows(keys, contents)
                    keys, contents, size = [], [], 0
                keys.append(key)
                contents.append(content)
                size += len(content)
            if keys:
                yield rows(keys, contents)

    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return list_keys(spark, root, options).repartition(n, "key").mapInArrow(read, "key string, length bigint, content binary")


def list_store(spark: SparkSession, root: str, options: dict[str, str] | None = None) -> DataFrame:
    """Every object under ``root``, recursively: key (relative to root), length, sha256. Objects are hashed
    piece by piece, so they may be of any size."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = resolve(root, options)
        for batch in batches:
            lengths, hashes = [], []
            for key in batch.column(0).to_pylist():
                length, digest = 0, hashlib.sha256()
                with fs.open_input_stream(f"{base.rstrip('/')}/{key}") as f:
                    while part := f.read(1 << 20):
                        length += len(part)
                        digest.update(part)
                lengths.append(length)
                hashes.append(digest.hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), pa.array(hashes, pa.string())],
                                             ["key", "length", "sha256"])

    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return list_keys(spark, root, options).repartition(n, "key").mapInArrow(read, "key string, length bigint, sha256 string")


def round_trip(files: DataFrame, store_root: str, collection_root: str,
               options: dict[str, str] | None = None) -> DataFrame:
    """Writes every file to ``store_root`` under its key relative to ``collection_root``, lists
    the store back recursively and compares contents by SHA-256 (hashes, not bytes, are joined).

    Columns: key, length, same. ``options`` (``storage_options``) say how to reach the store; credentials
    come from the environment.
    """
    keyed = files.select(paths.relative_key("path", collection_root).alias("key"), "content")
    write_keyed_files(keyed, store_root, options=options)
    back = list_store(files.sparkSession, store_root, options)
    original = keyed.select("key", F.sha2(F.col("content"), 256).alias("_o"))
    return back.join(original, "key", "left").select(
        "key", "length", F.coalesce(F.col("sha256") == F.col("_o"), F.lit(False)).alias("same"))
