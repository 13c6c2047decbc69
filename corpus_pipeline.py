"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage and the input table directory. All
stages except the last preserve their input columns. See each stage's operator for how it handles null or
empty text, null or duplicate ids, and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, when

from landfall.llm.classifier import QualityClassifier
from landfall.llm.decontamination import Decontamination
from landfall.llm.jaccard import JaccardJoin
from landfall.llm.lines import LineDedup
from landfall.llm.packing import pack_sequences
from landfall.llm.tokens import Tokenization
from landfall.sources.dataset import read_table
from landfall.sources.storage import Folder, scratch_scope, store


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on ``labels``. Keep all if there are no labels."""
    return QualityClassifier().filter(docs, read_table(spark, sf_dir, "labels"))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by many sources, keeping them in their first document, and update ``n_chars``.

    A document is dropped only if removing lines leaves it blank.
    """
    nested_df = docs.select(
        "doc_id", "text", "source", struct("*").dropFields("text").alias("others")
    )
    cleaned_df = LineDedup(keep_first=True).remove_boilerplate(nested_df)
    is_unchanged = col("n_removed_lines") == 0
    columns = {name: col("others")[name] for name in docs.columns} | {
        "text": col("text")
    }
    if "n_chars" in columns:
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(is_unchanged, columns["n_chars"]).otherwise(
            text_length
        )
    filtered_df = cleaned_df.filter(is_unchanged | col("text").rlike(r"\S"))
    return filtered_df.select(*(column.alias(name) for name, column in columns.items()))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return JaccardJoin().deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text overlaps an item in the ``benchmark`` table."""
    return Decontamination().filter(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, pack the chunks into 1024-token sequences and add a checksum of the token ids."""
    return pack_sequences(docs, Tokenization()).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("line_dedup", remove_boilerplate),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    output_dir = Folder.scratch(spark)
    for name, stage in STAGES:
        with scratch_scope():
            docs = store(stage(spark, docs, sf_dir), output_dir / name)
    return docs
