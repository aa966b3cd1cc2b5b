"""Jobs over a folder of Parquet tables (``documents``, ``pages``, ``benchmark``, ``labels``, ``embeddings``).

Every job takes ``(spark, tables_dir)`` and returns one row per document, page or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colonyframe.llm import (
    decontamination,
    fingerprints,
    lines,
    near_duplicates,
    nearest,
    packing,
    page_text,
    quality,
    resampling,
    search,
    sentences,
    sharding,
    url_filter,
)

#: Verdicts that are settled by hand: a host with its subdomains, and the start of a path.
URL_RULES = (
    url_filter.Rule("org/", "allow"), url_filter.Rule("example.org/es/", "block"),
    url_filter.Rule("example.org/en/1", "block"), url_filter.Rule("com/fr/", "allow"),
    url_filter.Rule("com/de/", "block"))


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deals the corpus into 8 shards of near-equal bytes, for as many equal readers."""
    dealt = sharding.byte_shards(table(spark, tables_dir, "documents"), 8)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allows or blocks every page by its URL, before anything is fetched or parsed.

    ``spark.colonyframe.urlLabels`` names a Parquet table of labelled URLs (``url``, ``label``: 1 for unwanted) to
    learn from. Without it, a small general table serves.
    """
    own = spark.conf.get("spark.colonyframe.urlLabels", None)
    labelled = spark.read.parquet(own) if own else spark.createDataFrame(url_filter.starter_urls(), "url string, label int")
    judged = url_filter.judge(table(spark, tables_dir, "pages").select("page_id", "url"), labelled, URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packs the corpus into sequences of at most 1024 tokens and lists every piece with a checksum.

    The tokenizer file lies in the folder that ``TOKENIZER_DIR`` names.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    sequences = packing.pack_documents(table(spark, tables_dir, "documents"), tokenizer)
    pieces = sequences.select("sequence_id", "step_id", "ids", F.explode("pieces").alias("piece"))
    ids = F.substring("ids", (F.col("piece.offset") * 4 + 1).cast("int"), (F.col("piece.length") * 4).cast("int"))
    return pieces.select("piece.doc_id", "piece.start", "piece.length", F.crc32(ids).alias("ids_crc32"),
                         "piece.doc_tokens", "sequence_id", "piece.offset", "step_id")


def contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document was copied from the benchmark, and from which items."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, table(spark, tables_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.filter("passages.item_id", lambda i: i.isNotNull())))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("bigint").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        decontamination.contaminated().alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups documents that share at least 85 % of their shingles and marks the one to keep."""
    return near_duplicates.group_documents(table(spark, tables_dir, "documents"), percent=85)


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus without later copies of passages of 30 words or more."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return sentences.remove_repeated_passages(docs)


def without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus without later copies of lines, near copies included."""
    return lines.remove_repeated_lines(table(spark, tables_dir, "documents").select("doc_id", "text"))


def _held_out(doc_id):
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores every document for quality; a fifth of the labels is held out to measure how well."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = table(spark, tables_dir, "labels").where(~_held_out(F.col("doc_id")))
    scored = quality.score(docs, labels.select("doc_id", F.col("quality").alias("label")))
    return scored.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints every document and the same text with its second half replaced by the next document's
    beginning, to show how far an edit moves a fingerprint."""
    docs = table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    own = fingerprints.with_next(fingerprints.with_anchors(docs, F.col("text"), "anchors"), "text", "anchors")
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = own.select("doc_id", n.cast("bigint").alias("n_chars"), "anchors", "next_anchors",
                        F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half)).alias("edited"))
    both = fingerprints.with_anchors(edited, F.col("edited"), "edited_anchors")
    return both.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                       fingerprints.as_text(F.col("anchors")).alias("fingerprint"),
                       fingerprints.as_text(F.col("edited_anchors")).alias("edited_fingerprint"),
                       fingerprints.likeness(F.col("anchors"), F.col("edited_anchors")).alias("near_edited"),
                       fingerprints.likeness(F.col("anchors"), F.col("next_anchors")).alias("near_next"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page, without what belongs to the site."""
    found = page_text.extract_text(table(spark, tables_dir, "pages"))
    return found.withColumn("n_chars", F.char_length("text").cast("bigint"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that share the most telling words with each benchmark item, to look into a leak by hand."""
    return search.rank_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 exact nearest neighbours of every fiftieth vector, which approximate indexes are measured against."""
    vectors = table(spark, tables_dir, "embeddings")
    return nearest.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draws a tenth of the corpus, by how much its words resemble those of the benchmark."""
    return resampling.resample(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
