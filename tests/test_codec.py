"""The image codec on real file kinds: whole and cut JPEGs, PNGs of every grey depth, zipped PySpark."""

import os
import pathlib
import struct
import subprocess
import sys
import zlib

import pyspark
import pytest

from colonyframe import codec


def gray_png(width: int, height: int, depth: int, value: int) -> bytes:
    """A grayscale PNG of one value at 1, 4, 8 or 16 bits a pixel."""
    def chunk(kind: bytes, data: bytes) -> bytes:
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data))

    bits = format(value, f"0{depth}b") * width
    bits += "0" * (-len(bits) % 8)
    row = b"\0" + int(bits, 2).to_bytes(len(bits) // 8, "big")
    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, depth, 0, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(row * height)) + chunk(b"IEND", b""))


def decode(spark, content: bytes):
    codec.register(spark)
    frame = spark.createDataFrame([(bytearray(content),)], "content binary")
    return frame.select(codec.decode_image(frame.content).alias("image")).first().image


@pytest.mark.parametrize(("depth", "value", "expected"),
                         [(1, 1, 255), (4, 8, 136), (8, 77, 77), (16, 0x80FF, 128)])
def test_gray_of_any_depth_has_one_channel_of_eight_bits(spark, depth, value, expected):
    image = decode(spark, gray_png(9, 5, depth, value))
    assert (image.width, image.height, image.n_channels) == (9, 5, 1)
    assert set(image.data) == {expected}


def test_a_jpeg_cut_short_is_not_an_image(spark):
    codec.register(spark)
    noise = bytearray((37 * i * i) % 251 for i in range(64 * 64 * 3))
    frame = spark.createDataFrame([(64, 64, 3, noise)], "w int, h int, c int, data binary")
    jpeg = bytes(frame.select(codec.encode_jpeg(frame.w, frame.h, frame.c, frame.data)).first()[0])
    whole = decode(spark, jpeg)
    assert (whole.width, whole.height, whole.n_channels) == (64, 64, 3)
    for part in (len(jpeg) // 4, len(jpeg) // 2, len(jpeg) * 3 // 4):
        assert decode(spark, jpeg[:part]) is None


def test_codec_builds_when_pyspark_is_imported_from_a_zip(tmp_path):
    home = pathlib.Path(pyspark.__file__).parent
    zips = sorted((home / "python" / "lib").glob("*.zip")) if home.is_dir() else []
    if not zips:
        pytest.skip("this PySpark ships no zipped copy of itself")
    script = """
from pyspark.sql import SparkSession
from colonyframe import codec
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
codec.register(spark)
print("zip" in __import__("pyspark").__file__, spark.sql("select cf_image_info(x'00') i").first().i)
"""
    root = pathlib.Path(codec.__file__).parents[2]
    env = os.environ | {"PYTHONPATH": os.pathsep.join([*map(str, zips), str(root)]),
                        "SPARK_HOME": str(home), "COLONYFRAME_JAR_DIR": str(tmp_path)}
    env.pop("PYSPARK_GATEWAY_PORT", None)
    done = subprocess.run([sys.executable, "-c", script], env=env, capture_output=True, text=True, timeout=300)
    assert "True None" in done.stdout, done.stderr[-2000:]
