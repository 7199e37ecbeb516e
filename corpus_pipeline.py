"""Turns raw documents into training tokens, in stages that each write a table.

    run(spark, folder)

applies STAGES to <folder>/documents.parquet. Every stage reads what the one before kept,
from Parquet in the session's shared folder, so a lost executor never sets it back further
than to the start of its stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wallclock.llm import bpe, decontaminate, jaccard, line_dedup, toxicity
from wallclock.llm.queries import default_ranks, held_out, table
from wallclock.llm.storage import written


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score is below the threshold of their language."""
    classifier = toxicity.train(docs, table(spark, folder, "labels").filter(~held_out()))
    return docs.filter(toxicity.score(F.col("text"), classifier, docs) < toxicity.threshold(F.col("lang"), classifier))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without runs of lines that occurred earlier; those of which nothing is left go."""
    count = "_".join(["removed", *docs.columns])  # no column has this name yet
    left = line_dedup.remove_repeated_lines(docs, count).filter((F.col(count) == 0) | F.col("text").rlike(r"[^ \t-\r]")).drop(count)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else left


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return jaccard.one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in which no benchmark item stands."""
    return decontaminate.without_leaks(docs, table(spark, folder, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, n_tokens and ids of every document, with digests of the ids and of what they decode to."""
    return bpe.encode_documents(docs, default_ranks(spark)).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids",
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of the documents in folder that all stages keep."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
