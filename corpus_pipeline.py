"""Five-stage pipeline that turns raw documents into token ids packed into training sequences.

Each stage consumes the full output of the previous one. All but the last return the five columns
of `documents` and drop any others. Every stage handles null and empty texts, rows without an id
and empty tables. Rows that share an id are deduplicated during near-duplicate removal.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from marquee.llm import jobs
from marquee.llm.minhash import drop_near_duplicates
from marquee.llm.mixing import explode_copies
from marquee.llm.packing import pack_chunks
from marquee.llm.secret_scan import redact_secrets
from marquee.llm.tables import TABLE_COLUMNS, read_corpus_table
from marquee.llm.toxicity import toxicity_score
from marquee.workspace import written

DOCUMENT = TABLE_COLUMNS["documents"]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labelled corpus."""
    score = toxicity_score("text", jobs.train_corpus_toxicity_model(spark, sf_dir))
    return docs.select(DOCUMENT).filter(score < jobs.TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per connected component of documents with 80% word 5-gram similarity."""
    return drop_near_duplicates(docs.select(DOCUMENT))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute `n_chars` where the text changed."""
    redacted = redact_secrets("text", jobs.starter_secret_model(spark))
    n_chars = expr("if(redacted <=> text, n_chars, length(redacted))")
    return (
        docs.select(*DOCUMENT, redacted.alias("redacted"))
        .withColumns({"text": col("redacted"), "n_chars": n_chars})
        .select(DOCUMENT)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the training mix weights, emitting zero to two copies of each."""
    return explode_copies(jobs.build_training_mix(docs.select(DOCUMENT)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row into chunks of token `ids` and pack them into training sequences."""
    return pack_chunks(jobs.build_training_chunks(docs), jobs.SEQUENCE_TOKENS)


PIPELINE_STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", remove_secrets),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
