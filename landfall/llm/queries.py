"""Queries that run each operator with production settings on the ``documents`` table of a Parquet dataset."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, sha2

from landfall.llm.classifier import QualityClassifier
from landfall.llm.decontamination import Decontamination
from landfall.llm.host_rules import HostRules
from landfall.llm.jaccard import JaccardJoin
from landfall.llm.language_model import LanguageModel
from landfall.llm.licenses import LicenseScan
from landfall.llm.lines import LineDedup
from landfall.llm.packing import pack_sequences
from landfall.llm.substrings import SubstringDedup
from landfall.llm.token_shards import write_shards
from landfall.llm.tokens import Tokenization
from landfall.sources.dataset import read_table, read_tables
from landfall.sources.storage import Folder

# The id of <|endoftext|> in the default vocabulary.
END_OF_TEXT_ID = 50256


def _in_fold(fold: int, n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to scratch storage as binary training shards and return the sequence index."""
    folder = Folder.scratch(spark) / "shards"
    tokenization = Tokenization(end_id=END_OF_TEXT_ID)
    index = write_shards(
        read_table(spark, data_dir, "documents"),
        folder,
        tokenization,
        pad_id=END_OF_TEXT_ID,
    )
    return index.withColumn("folder", lit(folder.path))


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its cluster of near duplicates."""
    return JaccardJoin().components(read_table(spark, data_dir, "documents"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's removed word count and a digest of its remaining text."""
    cleaned, longest = SubstringDedup().remove_repeats(
        read_table(spark, data_dir, "documents")
    )
    digests = cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )
    return digests.join(longest, "doc_id", "left").fillna({"longest_shared_window": 0})


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a model trained on six sevenths of the corpus."""
    return LanguageModel().score(
        read_table(spark, data_dir, "documents"), held_out=_in_fold(2, 7)
    )


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality rule failures and the filtering decision for its source."""
    return HostRules().judge(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on two thirds of the labels."""
    documents, labels = read_tables(spark, data_dir, "documents", "labels")
    held_out = coalesce(_in_fold(1, 3), lit(False))
    scored = QualityClassifier().classify(documents, labels.filter(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all license notices in the documents."""
    return LicenseScan().find(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each chunk's position and token id checksum."""
    chunks = pack_sequences(read_table(spark, data_dir, "documents"), Tokenization())
    return chunks.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the lines that occur in five or more sources."""
    cleaned = LineDedup().remove_boilerplate(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_removed_lines")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items quoted in each document."""
    return Decontamination().flag(
        *read_tables(spark, data_dir, "documents", "benchmark")
    )
