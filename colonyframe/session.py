"""Session helpers: shipping this package to Python workers and the shared working folder.

Python UDFs, ``mapInArrow`` kernels and the file sink run this package's code on executors, so
the package is zipped once (cached by content) and added with ``addPyFile``; workers then import
it whatever their ``PYTHONPATH``.

Intermediate tables that cut lineage (pinned row ids, graph frontiers, batch reports) go under
``spark.checkpoint.dir``, the shared folder the cluster names. It is read from the session; only
when it is unset (a local session, as in tests) is a fresh local folder set.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import threading
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

_PACKAGE_DIR = Path(__file__).resolve().parent
SPLITS_PER_CORE = 8
_LOCK = threading.Lock()
_SHIPPED: set[str] = set()


def _package_digest() -> str:
    h = hashlib.sha256()
    for f in sorted(_PACKAGE_DIR.rglob("*")):
        if f.is_file() and "__pycache__" not in f.parts:
            h.update(str(f.relative_to(_PACKAGE_DIR)).encode())
            h.update(f.read_bytes())
    return h.hexdigest()[:16]


def _package_zip() -> Path:
    cache = Path(os.environ.get("COLONYFRAME_JAR_DIR") or os.path.join(
        tempfile.gettempdir(), f"colonyframe-cache-{os.getuid()}"))
    target = cache / f"colonyframe-{_package_digest()}.zip"
    if target.exists():
        return target
    cache.mkdir(parents=True, exist_ok=True)
    partial = target.with_suffix(f".{os.getpid()}.tmp")
    with zipfile.ZipFile(partial, "w", zipfile.ZIP_DEFLATED) as z:
        for f in sorted(_PACKAGE_DIR.rglob("*")):
            if f.is_file() and "__pycache__" not in f.parts and f.suffix in (".py", ".java"):
                z.write(f, Path("colonyframe") / f.relative_to(_PACKAGE_DIR))
    os.replace(partial, target)
    return target


def ship_package(spark: SparkSession) -> None:
    """Makes ``colonyframe`` importable on every Python worker of this session (idempotent)."""
    sc = spark.sparkContext
    key = f"{sc.applicationId}"
    if key in _SHIPPED:
        return
    with _LOCK:
        if key in _SHIPPED:
            return
        sc.addPyFile(str(_package_zip()))
        _SHIPPED.add(key)


def split_finely(spark: SparkSession) -> None:
    """Lets file scans have several splits a core, unless the session says otherwise. By default there are about
    as many as cores; when each is minutes of work on images, most cores wait for the last ones."""
    key = "spark.sql.files.minPartitionNum"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, str(SPLITS_PER_CORE * spark.sparkContext.defaultParallelism))


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a fresh local one is set only when none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
    elif not re.match(r"local(\[|$)", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    else:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="colonyframe-checkpoint-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder URI under the shared checkpoint folder for one run's tables."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/colonyframe/{name}-{uuid.uuid4().hex[:12]}"
