"""The corpus operators applied to whole tables: each job takes (spark, tables folder)."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage, work_path
from ..tables import table
from . import (
    alignment,
    archives,
    centroids,
    decontamination,
    exact_duplicates,
    jaccard_join,
    main_text,
    repeated_lines,
    repeated_passages,
    sharding,
    toxicity,
    vector_neighbours,
    word_bpe,
)
from .skew import join_by_key


def held_out(id_col: str = "doc_id"):
    """The fifth of the ids that no model is fitted on."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def toxicity_model(spark: SparkSession, root: str):
    """Toxicity weights learned from the labelled documents that aren't held out."""
    settings = toxicity.FtrlSettings()
    labels = table(spark, root, "labels").select("doc_id", "toxic").filter(~held_out()).dropna()
    chosen = toxicity.sample_labels(labels, "doc_id", settings.max_rows)
    texts = table(spark, root, "documents").select("doc_id", "text")
    # at most about max_rows ids: a fixed bound
    return toxicity.fit(texts.join(F.broadcast(chosen), "doc_id"), settings=settings)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, and whether its id is held out from training."""
    weights = toxicity_model(spark, root)
    scored = table(spark, root, "documents").select("doc_id", held_out().alias("held_out"),
                                                    toxicity.score(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats evaluation items, and which items."""
    found = table(spark, root, "documents").select(
        "doc_id", decontamination.find_overlaps(F.col("text"), table(spark, root, "benchmark")).alias("found"))
    names = F.array_sort(F.transform("found.items", lambda item: item.cast("string")))
    return found.select(
        "doc_id", F.col("found.n_words").alias("n_words"),
        decontamination.span_words(F.col("found.spans")).alias("n_hit"),
        F.size("found.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(names, ",").cast("binary"), 256).alias("items_sha256"),
        decontamination.is_contaminated(F.col("found")).alias("contaminated"),
        F.col("found.spans").alias("spans"))


def unrepeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the long lines that many documents share, as a digest of what is kept."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    kept = repeated_lines.drop_repeated_lines(docs)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that are near-copies of each other, with each document's number of links."""
    return jaccard_join.near_copies(table(spark, root, "documents"))


def tokenizer_definition(folder: str | None = None) -> str:
    """The lower-casing word tokenizer in ``folder``, or else in the one that TOKENIZER_DIR names."""
    return word_bpe.read_definition(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests of both."""
    definition = tokenizer_definition()
    return word_bpe.digests(word_bpe.encode(table(spark, root, "documents"), definition), definition)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Web pages written as WARC archives, normalised and read back; of equal payloads, the page with the
    largest id is the response and the others revisit it."""
    written = archives.write_archives(table(spark, root, "pages"), work_path(spark, "crawl"))
    index = archives.normalise(written, work_path(spark, "archive"))
    records = cut_lineage(archives.read_payloads(index))
    keepers = records.groupBy("payload_digest").agg(F.max("page_id").alias("keeper"))
    typed = join_by_key(records, keepers, ["payload_digest"], "left")
    revisit = F.coalesce(F.col("page_id") != F.col("keeper"), F.lit(False))
    return typed.select("page_id", "payload_bytes", "payload_digest", F.when(revisit, "revisit").otherwise("response").alias("record_type"),
                        F.when(revisit, F.col("keeper")).alias("refers_to"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in shards of equal row counts that keep equal texts together."""
    placed = sharding.shard_documents(table(spark, root, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings of one label that point almost the same way, with links and connected groups."""
    return vector_neighbours.near_duplicates(table(spark, root, "embeddings"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract_text(table(spark, root, "pages")).withColumn("n_chars", F.char_length("text").cast("bigint"))


def shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of those that share passages of 50 words and more, and what it repeats of earlier ones."""
    return repeated_passages.passage_groups(table(spark, root, "documents"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the smallest id among texts that differ from its own in white space at most."""
    found = exact_duplicates.exact_duplicates(table(spark, root, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Every usable embedding with its cluster, and how tight that cluster and the whole clustering are."""
    members, middle = centroids.cluster(table(spark, root, "embeddings"))
    tightness = cut_lineage(members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")))
    digests = [(k, hashlib.sha256(",".join(map(str, row)).encode()).hexdigest()) for k, row in enumerate(middle.tolist())]
    each = spark.createDataFrame(digests, "cluster int, centroid_sha256 string").join(tightness, "cluster")
    total = tightness.agg(F.sum("cluster_inertia")).first()[0]
    return members.join(F.broadcast(each), "cluster").select(  # one row for each centroid
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(total).cast("bigint").alias("inertia"), "centroid_sha256")


def token_alignments(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """How the byte-level and the piece tokenizer in ``folder`` (or else in TOKENIZER_DIR) cut every document."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    definition = word_bpe.read_definition(os.path.join(folder, "byte_bpe_50k.json"))
    found = alignment.align(table(spark, root, "documents"), definition, model, digest_groups=True)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
