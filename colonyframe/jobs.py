"""Ready-made jobs over a folder of Parquet tables.

Each job takes ``(spark, tables_dir)``, where ``tables_dir`` holds ``<name>.parquet`` tables:

``plate_files``     listing of a plate collection (path, modification_time, length, content)
``plate_scans``     listing of a second collection, in JPEG
``store_receipts``  sale lines (sale_id, store, product, quantity)
``flower_samples``  flower measurements (sepal/petal length and width, species)
``species_names``   species lookup (species, common_name)
``lineitem``        order lines, used as a part-supplier graph

and returns a DataFrame. Jobs that write files put them under ``spark.colonyframe.outputRoot``
when the session sets it, else under a new folder in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colonyframe.operators import batching, graphs, images, labels, mapreduce, ml, records, samples, tables
from colonyframe.plans import batches as batch_plans
from colonyframe.plans import crops, datasets, recognition, reports
from colonyframe.session import work_dir
from colonyframe.sinks.files import write_keyed_files
from colonyframe.sinks.tables import CSV_READ_OPTIONS
from colonyframe.sinks.tables import write_table as write_table_to
from colonyframe.sources import files as file_sources
from colonyframe.sources import storage
from colonyframe.streaming import samples as stream


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def plates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_sources.load_listing(spark, f"{tables_dir.rstrip('/')}/plate_files.parquet")


#: Root folder of the listed plates, unless ``spark.colonyframe.collectionRoot`` names another.
COLLECTION_ROOT = "file:/data/plates/"


def collection_root(spark: SparkSession) -> str:
    return spark.conf.get("spark.colonyframe.collectionRoot", COLLECTION_ROOT)


def scans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_sources.load_listing(spark, f"{tables_dir.rstrip('/')}/plate_scans.parquet")


def output_root(spark: SparkSession, name: str) -> str:
    base = spark.conf.get("spark.colonyframe.outputRoot", None)
    return f"{base.rstrip('/')}/{name}" if base else work_dir(spark, name)


# --- collection listing and pairing -------------------------------------------------------

def scan_files(spark, tables_dir, pattern: str = "*.jpg"):
    """Metadata of files whose name matches a glob, at any depth."""
    return file_sources.scan_files(plates(spark, tables_dir), pattern)


def list_files(spark, tables_dir, suffix: str = ".json"):
    """Paths ending with a suffix; fails when there are none."""
    return file_sources.list_files(plates(spark, tables_dir), suffix)


def pair_samples(spark, tables_dir):
    """Annotation files paired with the image beside them."""
    return samples.pair_samples(plates(spark, tables_dir))


def missing_images(spark, tables_dir):
    """Annotation files without an image."""
    return samples.missing_images(plates(spark, tables_dir))


def orphan_images(spark, tables_dir):
    """Images without an annotation."""
    return samples.orphan_images(plates(spark, tables_dir))


def collection_inventory(spark, tables_dir):
    """Files and bytes per folder."""
    return reports.collection_inventory(plates(spark, tables_dir))


def late_images(spark, tables_dir):
    """Samples whose image was written after the annotation."""
    return reports.late_images(plates(spark, tables_dir))


# --- annotations and boxes --------------------------------------------------------------------

def read_annotations(spark, tables_dir):
    """Typed annotation columns, unreadable files flagged."""
    return labels.read_annotations(plates(spark, tables_dir))


def explode_labels(spark, tables_dir):
    """One row per box."""
    return labels.explode_annotation_labels(plates(spark, tables_dir))


def rescale_boxes(spark, tables_dir):
    """Boxes rescaled from the real image size to 1024 x 1024."""
    return labels.rescale_boxes(plates(spark, tables_dir))


def rescale_boxes_fixed_source(spark, tables_dir):
    """Boxes rescaled assuming 2048 x 2048 images."""
    return labels.rescale_boxes_fixed_source(plates(spark, tables_dir))


def replace_labels(spark, tables_dir):
    """Corrected annotation documents of good samples."""
    return labels.replace_labels(plates(spark, tables_dir))


def annotation_anomalies(spark, tables_dir):
    """Known inconsistencies per annotation."""
    return labels.annotation_anomalies(plates(spark, tables_dir))


def labels_or_empty(spark, tables_dir):
    """State of the labels key and number of boxes."""
    return labels.labels_or_empty(plates(spark, tables_dir))


def box_corners(spark, tables_dir):
    """Box edges."""
    return labels.box_corners(plates(spark, tables_dir))


def output_key(spark, tables_dir):
    """Output keys of every box and sample."""
    return labels.output_keys(plates(spark, tables_dir))


def json_round_trip(spark, tables_dir):
    """Annotations parsed and serialised again."""
    return labels.json_round_trip(plates(spark, tables_dir))


def path_stem(spark, tables_dir):
    """File name and stem of every file."""
    from colonyframe.functions import paths
    return plates(spark, tables_dir).select(
        "path", paths.file_name("path").alias("name"), paths.path_stem("path").alias("stem"))


def sibling_path(spark, tables_dir):
    """Expected image path of every annotation."""
    from colonyframe.functions import paths
    return file_sources.annotation_files(plates(spark, tables_dir).select("path")).select(
        "path", paths.sibling_path("path").alias("image_path"))


def strip_scheme(spark, tables_dir):
    """Local paths without the file: scheme."""
    from colonyframe.functions import paths
    return plates(spark, tables_dir).select("path", paths.strip_scheme("path").alias("local_path"))


def box_size_profile(spark, tables_dir):
    """Box sizes per class."""
    return reports.box_size_profile(plates(spark, tables_dir))


def box_size_percentiles(spark, tables_dir):
    """Approximate width percentiles per class."""
    return reports.box_size_percentiles(plates(spark, tables_dir))


def duplicate_output_keys(spark, tables_dir):
    """Keys written more than once."""
    return reports.duplicate_output_keys(plates(spark, tables_dir))


def boxes_out_of_bounds(spark, tables_dir):
    """Boxes not wholly inside their image."""
    return reports.boxes_out_of_bounds(plates(spark, tables_dir))


# --- outcomes and reports ---------------------------------------------------------------------

def class_box_summary(spark, tables_dir):
    """Boxes, plates, scaled x and area per class after resizing to 1024 x 1024."""
    return reports.class_box_summary(plates(spark, tables_dir))


def background_summary(spark, tables_dir):
    """Accepted plates and boxes per background."""
    return reports.background_summary(plates(spark, tables_dir))


def run_summary(spark, tables_dir):
    """Planned, succeeded and failed samples."""
    return reports.run_summary(plates(spark, tables_dir))


def error_sample(spark, tables_dir):
    """First five failures."""
    return reports.error_sample(plates(spark, tables_dir))


def split_outcomes(spark, tables_dir):
    """Failure reason per annotation."""
    return reports.split_outcomes(plates(spark, tables_dir))


def status_message(spark, tables_dir):
    """Per-sample outcome message."""
    return reports.status_message(plates(spark, tables_dir))


def image_size_profile(spark, tables_dir):
    """Decoded image sizes and channel counts per folder."""
    return reports.image_size_profile(plates(spark, tables_dir))


def validate_dataset(spark, tables_dir):
    """Every problem found, file by file."""
    return reports.validate_dataset(plates(spark, tables_dir))


# --- images ----------------------------------------------------------------------------------

def read_images(spark, tables_dir):
    """Decode status, size and channels of every image."""
    return images.read_images(plates(spark, tables_dir))


def resize_images(spark, tables_dir):
    """Every decodable image resized to 1024 x 1024."""
    return images.resize_images(plates(spark, tables_dir))


def encode_images(spark, tables_dir):
    """Every decodable image as JPEG bytes."""
    return images.encode_images(plates(spark, tables_dir))


def crop_boxes(spark, tables_dir):
    """Raw crops of every box of good samples."""
    files = plates(spark, tables_dir)
    usable, _ = datasets.usable_and_rejected(files, check_unsafe_class=False)
    return images.crop_boxes(usable, files).drop("class")


# --- dataset builds ------------------------------------------------------------------------

def prepare_datasets(spark, tables_dir):
    """Both training sets in one pass, one outcome row per annotation file."""
    return datasets.prepare_datasets(plates(spark, tables_dir), output_root(spark, "datasets"))


def segmentation_dataset(spark, tables_dir):
    """The segmentation set only."""
    return datasets.segmentation_dataset(plates(spark, tables_dir), output_root(spark, "segmentation"))


def classification_dataset(spark, tables_dir):
    """The classification set only."""
    return datasets.classification_dataset(plates(spark, tables_dir),
                                           output_root(spark, "classification"))


def class_balance(spark, tables_dir):
    """Crop files and inverse-frequency weight of each class."""
    return crops.class_balance(scans(spark, tables_dir))


def crop_statistics(spark, tables_dir):
    """Mean and spread of each colour channel over the crops of each class."""
    return crops.crop_statistics(scans(spark, tables_dir))


def recognise_colonies(spark, tables_dir):
    """How well each class is recognised on plates that the model has not seen."""
    return recognition.recognise_colonies(scans(spark, tables_dir))


def write_annotations(spark, tables_dir):
    """Corrected annotations written as indented JSON files."""
    from colonyframe.functions import paths
    files = plates(spark, tables_dir)
    documents = labels.corrected_documents(files).select(
        paths.segmentation_label_key(F.col("stem")).alias("key"), "path",
        F.col("document").alias("text"), F.encode(F.col("document"), "UTF-8").alias("content"))
    report = work_dir(spark, "annotations-report")
    write_keyed_files(documents, output_root(spark, "annotations"), report)
    return spark.read.schema("key string, path string, text string").parquet(report)


def write_files(spark, tables_dir):
    """Mirrors the collection under an output root, one file per row; ``written`` is null for a refused key."""
    from colonyframe.functions import paths
    files = plates(spark, tables_dir)
    keyed = files.select(paths.relative_key("path", collection_root(spark)).alias("key"), "content")
    report = work_dir(spark, "mirror-report")
    write_keyed_files(keyed, output_root(spark, "mirror"), report)
    return spark.read.schema("key string, written bigint").parquet(report)


def storage_access(spark, tables_dir):
    """Writes the collection to the configured store, lists it back recursively and compares."""
    files = plates(spark, tables_dir)
    store = spark.conf.get("spark.colonyframe.storeRoot", None) or output_root(spark, "store")
    return storage.round_trip(files, store, collection_root(spark), storage.options_from_conf(spark))


def process_batches(spark, tables_dir):
    """The dataset build in batches of 100, resumable."""
    out = output_root(spark, "batches")
    return batch_plans.process_batches(plates(spark, tables_dir), out, state_dir=f"{out}-state")


def random_batch_processing(spark, tables_dir):
    """The dataset build over 20 seeded random batches of 5%."""
    return batch_plans.random_batch_processing(plates(spark, tables_dir),
                                               output_root(spark, "random-batches"))


def stream_samples(spark, tables_dir):
    """The dataset build over the collection read as a stream."""
    root = output_root(spark, "stream")
    return stream.stream_samples(spark, tables_dir, f"{root}/out", f"{root}/checkpoint",
                                 listing="plate_files.parquet")


def stream_run_summary(spark, tables_dir):
    """Running totals of the streamed build."""
    root = output_root(spark, "stream-summary")
    return stream.stream_run_summary(spark, tables_dir, f"{root}/checkpoint",
                                     listing="plate_files.parquet")


# --- batching -----------------------------------------------------------------------------

def add_row_id(spark, tables_dir):
    """Dense row ids for annotation files."""
    files = file_sources.annotation_files(plates(spark, tables_dir).select("path"))
    return batching.add_row_id(files).select("path", "row_id")


def assign_batches(spark, tables_dir):
    """Fixed-size batches of 100 annotation files."""
    files = file_sources.annotation_files(plates(spark, tables_dir).select("path"))
    return batching.assign_batches(files, 100).select("path", "row_id", "batch_id")


def random_batches(spark, tables_dir):
    """20 seeded random batches of 5%."""
    files = file_sources.annotation_files(plates(spark, tables_dir).select("path"))
    return batching.random_batches(files).select("path", "batch_id")


def filter_range(spark, tables_dir, start: int = 1000, end: int = 2000):
    """Sale lines with start <= sale_id < end."""
    return tables.filter_range(table(spark, tables_dir, "store_receipts"), "sale_id", start, end)


# --- tables ----------------------------------------------------------------------------------

def flowers(spark, tables_dir):
    return table(spark, tables_dir, "flower_samples")


def select_columns(spark, tables_dir):
    """sepal_length, petal_length and species."""
    return tables.select_columns(flowers(spark, tables_dir), "sepal_length", "petal_length", "species")


def derive_column(spark, tables_dir):
    """Flowers with sepal_area."""
    return tables.with_sepal_area(flowers(spark, tables_dir))


def drop_columns(spark, tables_dir):
    """sepal_area added, then dropped again."""
    return tables.drop_columns(tables.with_sepal_area(flowers(spark, tables_dir)), "sepal_area")


def filter_rows(spark, tables_dir):
    """Setosa flowers with sepal_length above 5.0."""
    return tables.filter_rows(flowers(spark, tables_dir))


def sort_rows(spark, tables_dir):
    """Flowers ranked by sepal_length, largest first."""
    return tables.sort_rows(flowers(spark, tables_dir))


def preview(spark, tables_dir):
    """The first 20 flowers."""
    return tables.preview(flowers(spark, tables_dir))


def top_k(spark, tables_dir):
    """The five longest sepals."""
    return tables.top_k(flowers(spark, tables_dir))


def describe_table(spark, tables_dir):
    """Typed summary statistics of every numeric flower column."""
    return tables.describe_table(flowers(spark, tables_dir))


def schema_table(spark, tables_dir):
    """The flower table's schema as rows."""
    return tables.schema_table(spark, flowers(spark, tables_dir))


def group_average(spark, tables_dir):
    """Average petal length per species."""
    return tables.group_average(flowers(spark, tables_dir))


def join_lookup(spark, tables_dir):
    """Flowers with their common species name."""
    return tables.join_lookup(flowers(spark, tables_dir), table(spark, tables_dir, "species_names"))


def species_profile(spark, tables_dir):
    """Per-species profile of the known species."""
    return tables.species_profile(flowers(spark, tables_dir), table(spark, tables_dir, "species_names"))


def count_rows(spark, tables_dir):
    """Rows of each project table."""
    return tables.count_rows({name: table(spark, tables_dir, name) for name in
                              ("plate_files", "store_receipts", "flower_samples", "species_names")})


def read_parquet(spark, tables_dir):
    """The sale lines read from their Parquet location."""
    from colonyframe.sources.tables import read_parquet as read
    return read(spark, f"{tables_dir.rstrip('/')}/store_receipts.parquet")


def write_table(spark, tables_dir):
    """Sale lines written as Parquet, CSV and JSON and read back; fails unless all three hold the same rows."""
    receipts = table(spark, tables_dir, "store_receipts")
    root = output_root(spark, "tables")
    schema = "sale_id bigint, store string, product string, quantity int"
    digest = F.struct(F.count("*"), F.sum(F.xxhash64("sale_id", "store", "product", "quantity").cast("decimal(20,0)")))
    back, found = {}, {}
    for fmt in ("parquet", "csv", "json"):
        write_table_to(receipts, f"{root}/receipts.{fmt}", fmt)
        options = CSV_READ_OPTIONS if fmt == "csv" else {}
        back[fmt] = spark.read.schema(schema).options(**options).format(fmt).load(f"{root}/receipts.{fmt}")
        found[fmt] = back[fmt].agg(digest).first()[0]
    if len(set(found.values())) > 1:
        raise ValueError(f"rows changed on the way: {found}")
    return back["parquet"]


def sql_query(spark, tables_dir):
    """A SQL statement over the four project tables registered as views."""
    views = {name: table(spark, tables_dir, name) for name in
             ("plate_files", "store_receipts", "flower_samples", "species_names")}
    return records.sql_query(spark, PROFILE_SQL, views)


# Per-table profile used by sql_query: row counts and one headline figure per table.
PROFILE_SQL = """
SELECT 'plate_files' AS table_name, COUNT(*) AS row_count,
       CAST(COALESCE(SUM(length), 0) AS DOUBLE) AS figure FROM plate_files
UNION ALL
SELECT 'store_receipts', COUNT(*), CAST(COALESCE(SUM(quantity), 0) AS DOUBLE) FROM store_receipts
UNION ALL
SELECT 'flower_samples', COUNT(*), AVG(f.sepal_length)
FROM flower_samples f LEFT SEMI JOIN species_names n ON f.species = n.species
UNION ALL
SELECT 'species_names', COUNT(*), CAST(COUNT(DISTINCT species) AS DOUBLE) FROM species_names
"""


def map_records(spark, tables_dir):
    """A Python function applied to every file record: annotation box counts, errors as rows."""
    from pyspark.sql import types as T
    files = plates(spark, tables_dir).select("path", "length", "content")
    schema = T.StructType([T.StructField("kind", T.StringType()),
                           T.StructField("boxes", T.IntegerType())])
    return records.map_records(files, records.annotation_box_count, schema, key="path")


# --- map / shuffle / reduce -------------------------------------------------------------

def emit_pairs(spark, tables_dir):
    """(product, quantity) pairs."""
    return mapreduce.emit_pairs(table(spark, tables_dir, "store_receipts"))


def group_values(spark, tables_dir):
    """All sale ids and quantities per product."""
    return mapreduce.group_values(table(spark, tables_dir, "store_receipts"))


def sum_by_key(spark, tables_dir):
    """Total quantity per product."""
    return mapreduce.sum_by_key(table(spark, tables_dir, "store_receipts"))


def store_product_totals(spark, tables_dir):
    """Lines and totals per store and product."""
    return mapreduce.store_product_totals(table(spark, tables_dir, "store_receipts"))


def product_totals_clean(spark, tables_dir):
    """Totals per cleaned product name after removing re-sent lines."""
    return mapreduce.product_totals_clean(table(spark, tables_dir, "store_receipts"))


# --- models and graphs ----------------------------------------------------------------------

def fit_regression(spark, tables_dir):
    """Petal length against sepal length by least squares."""
    return ml.fit_regression(flowers(spark, tables_dir))


def fit_random_forest(spark, tables_dir):
    """Seeded random forest predicting species; accuracy per species."""
    return ml.fit_random_forest(flowers(spark, tables_dir))


def shortest_paths(spark, tables_dir):
    """Hop distances in the part-supplier graph from the three smallest parts."""
    lineitem = table(spark, tables_dir, "lineitem")
    return graphs.shortest_paths(graphs.part_supplier_edges(lineitem), graphs.smallest_parts(lineitem), 6)


def communities(spark, tables_dir):
    """Label-propagation communities of the part-supplier graph."""
    lineitem = table(spark, tables_dir, "lineitem")
    return graphs.communities(graphs.part_supplier_edges(lineitem), 5)
