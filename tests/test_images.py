import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import collection
from colonyframe import codec
from colonyframe.operators import images, samples
from conftest import png


def test_jpeg_round_trip_is_close(spark):
    codec.register(spark)
    smooth = png(48, 32, 3, lambda x, y, c: (2 * x + 3 * y + 40 * c) % 256)
    df = spark.createDataFrame([(smooth,)], "content binary")
    dec = df.select(codec.decode_image(F.col("content")).alias("d")).select("d.*")
    enc = dec.select("width", "height", "data",
                     codec.encode_jpeg(F.col("width"), F.col("height"), F.col("n_channels"), F.col("data")).alias("j"))
    back = enc.select("data", codec.decode_image(F.col("j")).alias("b")).first()
    assert back.b.width == 48 and back.b.height == 32 and back.b.n_channels == 3
    diff = np.abs(np.frombuffer(back.b.data, np.uint8).astype(int) - np.frombuffer(back.data, np.uint8).astype(int))
    assert diff.mean() <= 4


def test_read_and_resize_images(spark):
    files = collection.frame(spark)
    info = {r.path.rsplit("/", 1)[1]: r for r in images.read_images(files).collect()}
    assert info["1.jpg"].valid and (info["1.jpg"].width, info["1.jpg"].height) == (64, 48)
    assert not info["10.jpg"].valid and info["10.jpg"].width is None
    assert "14.JPG" not in info
    resized = images.resize_images(files, (8, 6)).collect()
    assert all(len(r.data) == 8 * 6 * r.n_channels for r in resized)
    assert len(resized) == sum(1 for r in info.values() if r.valid)


def test_one_crop_per_box_with_the_box_size(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    import collection as col

    box_lists = st.lists(st.tuples(st.integers(-20, 70), st.integers(-20, 60), st.integers(1, 30),
                                   st.integers(1, 30)), min_size=0, max_size=12)

    @settings(max_examples=6, deadline=None)
    @given(box_lists)
    def check(boxes):
        labels_ = [col.box(i + 1, x, y, w, h) for i, (x, y, w, h) in enumerate(boxes)]
        rows = [(col.ROOT + "p/1.jpg", col.T0, 0, png(64, 48)),
                (col.ROOT + "p/1.json", col.T0, 0, col.doc(1, labels_))]
        files = spark.createDataFrame(rows, col.SCHEMA)
        good = samples.good_samples(files)
        crops = images.crop_boxes(good, files).collect()
        assert sorted((r.position, r.width, r.height) for r in crops) == \
            [(i + 1, w, h) for i, (_, _, w, h) in enumerate(boxes)]
        assert all(len(r.data) == r.width * r.height * 3 for r in crops)

    check()


def test_few_large_images_do_not_wait_for_a_hundred_rows_in_a_writer(spark, scratch):
    rows = [(f"{i}.jpg", collection.T0, 1, png(8, 8)) for i in range(6)]
    resized = images.resize_images(spark.createDataFrame(rows, collection.SCHEMA).coalesce(1))
    resized.write.option("parquet.block.size", 4 * 1024 * 1024).option("parquet.enable.dictionary", False) \
        .option("compression", "none").parquet(f"{scratch}/resized")
    (part,) = Path(scratch, "resized").glob("*.parquet")
    assert pq.ParquetFile(part).num_row_groups > 1


def test_crops_hold_one_image_at_a_time():
    side, n = 1000, 20
    label = {"id": 1, "class": "E.coli", "x": 0, "y": 0, "width": 2, "height": 2}
    row = {"path": "a", "stem": "a", "sample_id": 1, "labels": [label], "text": "", "width": side, "height": side,
           "n_channels": 1, "data": bytes(side * side)}
    batch = pa.RecordBatch.from_pylist([row] * n)
    tracemalloc.start()
    try:
        kinds = [k for out in images._item_batches((8, 8), False, True)(iter([batch])) for k in out.column("kind").to_pylist()]
        assert tracemalloc.get_traced_memory()[1] < 5 * side * side
    finally:
        tracemalloc.stop()
    assert kinds == ["crop", "sample"] * n


def test_images_are_scanned_in_more_splits_than_cores(spark, scratch):
    collection.frame(spark).repartition(24, "path").write.parquet(f"{scratch}/listing")
    stored = len(list(Path(f"{scratch}/listing").glob("*.parquet")))
    listing = spark.read.parquet(f"{scratch}/listing")
    assert samples.image_status(listing).rdd.getNumPartitions() == stored > 2 * spark.sparkContext.defaultParallelism
