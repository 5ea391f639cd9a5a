"""From raw documents to an encoded training corpus.

Each stage takes (spark, docs, tables_dir) and works on all that the one before it kept.
Its result is stored and read again, so a restart or a lost executor costs one stage
at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm import line_dedup, near_duplicates, piece_transducer, source_mixing, toxicity
from cartwheel.session import fresh_dir
from cartwheel.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones doesn't find toxic."""
    model = toxicity.fit(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    return docs.where(toxicity.toxicity_score(model, "text") < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that repeat earlier ones."""
    return line_dedup.without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, the one of the smallest id, of each group of near duplicates."""
    groups = near_duplicates.near_duplicate_groups(docs)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source comes near its share.

    The mixture may end inside a document; that one counts as whole from half on.
    """
    # Ids may be missing or occur twice, so rows go by their content too, and equal rows by number.
    content = F.struct("doc_id", F.xxhash64(*docs.columns).alias("hash"))
    sized = docs.select(content.alias("content"), "source", source_mixing.count_words("text").alias("size"))
    number = F.row_number().over(Window.partitionBy("content").orderBy("size"))
    taken = source_mixing.mixed_sizes(sized.select(F.struct("content", number.alias("number")).alias("doc_id"), "source", "size"))
    copies = taken.where("taken > 0").groupBy("doc_id.content").agg(
        F.sum(F.round(F.col("taken") / F.col("size"))).cast("int").alias("copies"))
    # One of several equal rows stands for the copies of all.
    rows = docs.select(content.alias("content"), F.struct("*").alias("row")).dropDuplicates(["content"])
    rows = rows.join(copies.where("copies > 0"), "content")
    return rows.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document as SentencePiece ids."""
    return piece_transducer.encoded_texts(docs, piece_transducer.default_model_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents and return what the last one stored."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    folder = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
