"""From raw documents to training sequences: the stages of a language-model corpus, in order.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; ``run`` writes it as Parquet in the
shared checkpoint folder and hands what it reads back to the next. All but the last keep the columns of
``documents``.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colonyframe.llm import decontamination, groups, lines, near_duplicates, packing, quality
from colonyframe.llm.jobs import table
from colonyframe.session import work_dir


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that their labelled neighbours do not vote down."""
    labels = table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return quality.score(docs, labels).where("score >= 0.3").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without lines that an earlier document has. Near-duplicates of each other lose the same lines, so
    that the next stage still knows them."""
    copies = (near_duplicates.group_documents(docs).where("not kept").groupBy("doc_id")
              .agg(F.min("component_id").alias("first")))
    others = F.struct(*(c for c in docs.columns if c != "text"))
    own = (docs.select(others.alias("row"), "doc_id", "text").join(copies, "doc_id", "left")
           .withColumn("first", F.coalesce("first", "doc_id")))
    cut = lines.remove_repeated_lines(groups.stored(own), together="first")  # stored, as it is read several times
    columns = {c: F.col("text" if c == "text" else f"row.{c}") for c in docs.columns}
    columns["n_chars"] = F.when(F.col("n_cut") > 0, F.char_length("text")).otherwise(F.col("row.n_chars"))
    return cut.select(*(columns[c].alias(c) for c in docs.columns))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates. Those without words or an id have no duplicates."""
    copies = near_duplicates.group_documents(docs).groupBy("doc_id").agg(F.bool_or("kept").alias("kept")).where("not kept")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which less than a twentieth was copied from the benchmark."""
    found = decontamination.find_passages(docs, table(spark, tables_dir, "benchmark"))
    return found.where(~decontamination.contaminated()).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Full sequences of token ids, ready for training."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns the packed sequences."""
    docs = table(spark, tables_dir, "documents")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
