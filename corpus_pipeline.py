"""From raw documents to token ids: the corpus operators as stages that run one after another.

Each stage takes (spark, docs, tables folder) and works on all documents that the stage before it
kept. All but the last return the columns of the documents table. ``run`` writes every stage's result
as Parquet in the session's shared folder and reads it again, so a lost executor never costs more than
the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercast.llm import decontamination, jaccard_join, jobs, repeated_lines, toxicity, word_bpe
from ordercast.session import work_path
from ordercast.tables import table


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    weights = jobs.toxicity_model(spark, sf_dir)
    return docs.filter(toxicity.score(F.col("text"), weights) < 0.5)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the long lines that many of them share."""
    kept = repeated_lines.drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.char_length("text").cast("bigint")).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-copies, the document with the smallest id."""
    groups = jaccard_join.near_copies(docs)
    return docs.join(groups.filter("group_id != doc_id").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def reject_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth repeats evaluation items."""
    found = decontamination.find_overlaps(F.col("text"), table(spark, sf_dir, "benchmark"))
    return docs.withColumn("_found", found).filter(~decontamination.is_contaminated(F.col("_found"))).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return word_bpe.token_ids(word_bpe.encode(docs, jobs.tokenizer_definition()))


STAGES = [
    ("toxicity", reject_toxic),
    ("repeated lines", drop_shared_lines),
    ("near-copies", keep_one_of_near_copies),
    ("decontamination", reject_contaminated),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of every document that all stages keep."""
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = work_path(spark, f"corpus-stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
