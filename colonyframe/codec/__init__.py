"""Image codec UDFs that run inside the JVM.

Decoding and JPEG encoding use the JDK's ``javax.imageio`` (see ``ImageCodec.java``), so the bytes
never need a Python imaging library. The Java source ships with the package; the first call in a
session compiles it once with ``javac`` (cached per source version), adds the jar to the session
with ``ADD JAR`` so that executors fetch it, and registers three SQL functions:

``cf_decode_image(content)``  struct(width, height, n_channels, data) or null
``cf_image_info(content)``    struct(width, height, n_channels) or null, without the pixels
``cf_encode_jpeg(width, height, n_channels, data, quality)``  baseline JPEG bytes

When the class is already on the classpath (for instance a cluster started with ``--jars``), the
compile step is skipped.
"""

from __future__ import annotations

import hashlib
import os
import shutil
import subprocess
import tempfile
import threading
from importlib import resources
from pathlib import Path

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SOURCE = Path(__file__).with_name("ImageCodec.java")
_CLASS = "colonyframe.codec.ImageCodec"
_LOCK = threading.Lock()

DECODED_TYPE = T.StructType(
    [
        T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("n_channels", T.IntegerType()),
        T.StructField("data", T.BinaryType()),
    ]
)
INFO_TYPE = T.StructType(
    [
        T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("n_channels", T.IntegerType()),
    ]
)

DECODE = "cf_decode_image"
INFO = "cf_image_info"
ENCODE = "cf_encode_jpeg"


def _jar_cache_dir() -> Path:
    base = os.environ.get("COLONYFRAME_JAR_DIR") or os.path.join(
        tempfile.gettempdir(), f"colonyframe-cache-{os.getuid()}"
    )
    return Path(base)


def _run(command: list[str]) -> None:
    """Runs a JDK tool; what it printed becomes part of the error."""
    done = subprocess.run(command, capture_output=True, text=True)
    if done.returncode:
        raise RuntimeError(f"{Path(command[0]).name} could not build the image codec: "
                           f"{(done.stderr or done.stdout)[-2000:]}")


def build_jar(spark: SparkSession) -> Path:
    """Compiles ImageCodec.java into a jar, reusing an earlier build of the same source.

    Spark's classes come from the class path of the running JVM, which holds them wherever PySpark
    itself was imported from (a folder, ``pyspark.zip``).
    """
    source = resources.files(__package__).joinpath(_SOURCE.name).read_bytes()
    digest = hashlib.sha256(source).hexdigest()[:16]
    target = _jar_cache_dir() / f"colonyframe-codec-{digest}.jar"
    if target.exists():
        return target
    javac = shutil.which("javac")
    jar = shutil.which("jar")
    if javac is None or jar is None:
        raise RuntimeError("javac and jar are needed to build the image codec; "
                           "or start Spark with the codec jar on its classpath")
    classpath = spark.sparkContext._jvm.System.getProperty("java.class.path")
    target.parent.mkdir(parents=True, exist_ok=True)
    with tempfile.TemporaryDirectory(prefix="colonyframe-javac-") as work:
        source_file = Path(work) / "src" / _SOURCE.name  # the package may itself lie in a zip
        source_file.parent.mkdir()
        source_file.write_bytes(source)
        _run([javac, "-nowarn", "-cp", classpath, "-d", f"{work}/classes", str(source_file)])
        partial = target.with_suffix(f".{os.getpid()}.tmp")
        _run([jar, "cf", str(partial), "-C", f"{work}/classes", "."])
        os.replace(partial, target)
    return target


def _class_visible(spark: SparkSession) -> bool:
    jvm = spark.sparkContext._jvm
    try:
        jvm.java.lang.Class.forName(_CLASS, False, jvm.Thread.currentThread().getContextClassLoader())
        return True
    except Exception:
        return False


def _registered(spark: SparkSession) -> bool:
    return spark.catalog.functionExists(DECODE)


def register(spark: SparkSession) -> None:
    """Makes the three codec functions available in this session (idempotent)."""
    if _registered(spark):
        return
    with _LOCK:
        if _registered(spark):
            return
        if not _class_visible(spark):
            spark.sql(f"ADD JAR '{build_jar(spark).as_posix()}'")
        spark.udf.registerJavaFunction(DECODE, f"{_CLASS}$Decode", DECODED_TYPE)
        spark.udf.registerJavaFunction(INFO, f"{_CLASS}$Info", INFO_TYPE)
        spark.udf.registerJavaFunction(ENCODE, f"{_CLASS}$EncodeJpeg", T.BinaryType())


def decode_image(content: Column) -> Column:
    """Decoded pixels of an image column; null when the bytes are not a complete image."""
    return F.call_function(DECODE, content)


def image_info(content: Column) -> Column:
    """Size and channel count of an image column after a full decode; null when undecodable."""
    return F.call_function(INFO, content)


def encode_jpeg(width: Column, height: Column, n_channels: Column, data: Column,
                quality: int = 75) -> Column:
    """Baseline JPEG bytes of raw pixels (BGR order, alpha dropped) at the given quality."""
    return F.call_function(ENCODE, width, height, n_channels, data, F.lit(int(quality)))
