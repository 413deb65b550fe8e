"""Queries that run the text operators on a dataset's tables with production parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, lpad, sha2, size

from offblock.llm import bpe, multi_index, quality_rules
from offblock.llm.columns import utf8
from offblock.llm.html_extraction import extract_text
from offblock.llm.mixing import plan_mix
from offblock.llm.quality_classifier import score_quality, train_quality_model
from offblock.llm.simhash import near_duplicate_groups
from offblock.llm.suffix_dedup import remove_duplicate_substrings

MIN_REPEAT_BYTES = 100
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
QUERY_ID_STEP = 100
NEIGHBOURS = 10
FOLDS = 4
HELD_OUT_FOLD = 2
MIN_GOOD_SCORE = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a dataset."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return substring deduplication stats per document, with a digest of the remaining text."""
    deduplicated = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), MIN_REPEAT_BYTES
    )
    n_bytes = length(utf8("text")).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenizer = bpe.Tokenizer(bpe.read_ranks())
    encoded = bpe.encode_texts(read_table(spark, data_dir, "documents"), tokenizer)
    return bpe.decode_ids(encoded, tokenizer).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the mix, with its source's target."""
    documents = read_table(spark, data_dir, "documents")
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_mix(documents, SOURCE_WEIGHTS, max_epochs=MAX_EPOCHS).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    n_chars = length("text").cast("long").alias("n_chars")
    return extract_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", n_chars
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the quality rules on the labels and return each document's counts and results."""
    documents = read_table(spark, data_dir, "documents")
    cutoffs = quality_rules.calibrate_cutoffs(
        documents, read_table(spark, data_dir, "labels")
    )
    return quality_rules.apply_rules(documents, cutoffs).select(
        "doc_id", *quality_rules.REPORTED_COUNTS, "base_failed", "kept", "failed_rules"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    documents = read_table(spark, data_dir, "documents")
    fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    groups = near_duplicate_groups(documents, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.select("doc_id", fingerprint, "component_id")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 10 nearest to each one whose id is a multiple of 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.where(col("vec_id") % QUERY_ID_STEP == 0)
    return multi_index.search(multi_index.build_index(vectors), queries, NEIGHBOURS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on all but the held-out fold."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % FOLDS
    is_held_out = fold.eqNullSafe(HELD_OUT_FOLD)
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~is_held_out)
    return score_quality(documents, train_quality_model(documents, labels)).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= MIN_GOOD_SCORE).cast("int").alias("predicted"),
    )
