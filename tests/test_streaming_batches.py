import datetime as dt
import os
from pathlib import Path

import collection
from colonyframe.jobs import stream_run_summary, stream_samples


def _write_listing(spark, rows, folder, name):
    """One Parquet file holding listing rows, as an arriving batch of a collection."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    os.makedirs(folder, exist_ok=True)
    schema = pa.schema([("path", pa.string()), ("modification_time", pa.timestamp("us", tz="UTC")),
                        ("length", pa.int64()), ("content", pa.binary())])
    table = pa.Table.from_pylist(
        [{"path": p, "modification_time": t.replace(tzinfo=dt.timezone.utc), "length": n, "content": c}
         for p, t, n, c in rows], schema=schema)
    pq.write_table(table, os.path.join(folder, name))


def test_stream_of_a_listing_stored_in_parts(spark, scratch):
    rows = collection.rows()
    for n in range(2):
        _write_listing(spark, rows[n::2], os.path.join(scratch, "plate_files.parquet"), f"part-{n}.parquet")
    built = stream_samples(spark, scratch)
    assert built.count() == 14 and built.where("status = 'ok'").count() == 3
    assert stream_run_summary(spark, scratch).first()[:] == (14, 3, 10, 1)
