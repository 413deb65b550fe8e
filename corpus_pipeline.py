"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes a session, the previous stage's output and the dataset directory. All but the last
preserve the input columns. Every stage handles nulls in any column, duplicate rows, extra columns
and empty input, as documented by its operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from offblock.llm import bpe, mixing, quality_rules, queries, simhash, suffix_dedup
from offblock.llm.columns import utf8
from offblock.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with quality rules calibrated on ``labels``. Drops null and empty texts."""
    cutoffs = quality_rules.calibrate_cutoffs(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    evaluated_df = quality_rules.apply_rules(
        _select_operator_inputs(docs, "text", "lang"), cutoffs
    )
    row = col("row").withField("text", col("text"))
    return evaluated_df.where("kept").select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the lowest ID in each group."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings that occur earlier in the corpus and recompute ``n_chars``.

    All rows are kept, even if their text becomes empty. Null texts stay null.
    """
    input_df = _select_operator_inputs(docs, "doc_id", "text")
    kept_text = col("kept_text")
    row = (
        col("row")
        .withField("text", kept_text)
        .withField("n_chars", length(kept_text).cast("long"))
    )
    deduped_df = suffix_dedup.remove_duplicate_substrings(
        input_df, queries.MIN_REPEAT_BYTES
    )
    return deduped_df.select(row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target weight. Upsampled rows keep their ``doc_id``."""
    return mixing.mix(docs, queries.SOURCE_WEIGHTS, max_epochs=queries.MAX_EPOCHS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode texts as ``token_ids`` and flag whether they round-trip. Null texts have no tokens."""
    tokenizer = bpe.Tokenizer(bpe.read_ranks())
    decoded_df = bpe.decode_ids(bpe.encode_texts(docs, tokenizer), tokenizer)
    round_trips = (col("decoded") == utf8("text")).alias("round_trips")
    return decoded_df.select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", round_trips
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("mix_sources", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _select_operator_inputs(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select ``input_cols`` plus a ``row`` struct that protects columns from being overwritten.

    The struct's text field is set to null to avoid shuffling the text twice.
    """
    row = struct("*").withField("text", lit(None).cast("string"))
    return docs.select(*input_cols, row.alias("row"))
