"""Jobs that run the corpus operators on full tables with production settings."""

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_position,
    array_sort,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    sha2,
    sort_array,
    struct,
    transform,
)

from marquee.llm.chat import rotate_perspectives
from marquee.llm.embeddings import find_near_duplicate_vectors
from marquee.llm.licenses import find_licenses
from marquee.llm.minhash import SimilarityConfig, find_near_duplicate_groups
from marquee.llm.mixing import assign_cyclic_weights, mix_sources
from marquee.llm.packing import pack_chunks
from marquee.llm.secret_examples import generate_example_findings
from marquee.llm.secret_patterns import DEFINITE_PATTERNS, SECRET_KINDS
from marquee.llm.secret_scan import SecretModel, find_secrets, train_secret_model
from marquee.llm.tables import read_corpus_table
from marquee.llm.texts import word_count
from marquee.llm.tokens import tokenize_into_chunks, read_tokenizer_json
from marquee.llm.toxicity import ToxicityModel, toxicity_score, train_toxicity_model
from marquee.workspace import written

SOURCE_WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
EOS_TOKEN_ID = 1
TOXICITY_THRESHOLD = 0.3
# Hold out a quarter of the labels from training so they can be used to evaluate the scores.
HOLDOUT_PREDICATE = "coalesce(crc32(string(doc_id)) % 4 = 2, false)"


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to the training mix, including repeats."""
    docs = read_corpus_table(spark, data_dir, "documents")
    doc_sizes = written(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    return build_training_mix(doc_sizes, size=col("size")).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and hash of each document's definite secrets, plus all its secret spans."""
    docs = read_corpus_table(spark, data_dir, "documents")
    findings = docs.select(
        "doc_id", find_secrets("text", starter_secret_model(spark)).alias("found")
    )
    definite_spans = F.filter(
        "found", lambda span: span["kind"].isin(*DEFINITE_PATTERNS)
    )
    return findings.select(
        "doc_id",
        *(
            expr(f"bigint(size(filter(found, s -> s.kind = '{k}'))) AS n_{k}")
            for k in DEFINITE_PATTERNS
        ),
        sha2(_format_spans(definite_spans), 256).alias("base_sha256"),
        _format_spans(col("found")).alias("spans"),
    )


def text_near_duplicates(
    spark: SparkSession, data_dir: str, *, words: int = 4
) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), SimilarityConfig(words)
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licenses, and every notice with its diff from the template."""
    docs = read_corpus_table(spark, data_dir, "documents")
    declared = F.filter("notices", lambda notice: notice["verdict"] != "altered")[
        "license"
    ]
    return docs.select("doc_id", find_licenses("text").alias("notices")).select(
        "doc_id", array_sort(array_distinct(declared)).alias("licenses"), "notices"
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as training text, once from each participant's perspective."""
    return rotate_perspectives(read_corpus_table(spark, data_dir, "conversations"))


def vector_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count, near-duplicate group and whether deduplication keeps it."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def sequence_packing(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the training sequences and its token id checksum."""
    chunks = build_training_chunks(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out."""
    score = toxicity_score("text", train_corpus_toxicity_model(spark, data_dir))
    return (
        read_corpus_table(spark, data_dir, "documents")
        .select(
            "doc_id", expr(HOLDOUT_PREDICATE).alias("held_out"), score.alias("score")
        )
        .withColumn("predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int"))
    )


def build_training_mix(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Run `mix_sources` with the production weights and budget."""
    weights = assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return mix_sources(
        docs, weights, budget_share=BUDGET_SHARE, max_epochs=MAX_EPOCHS, size=size
    )


def build_training_chunks(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run `tokenize_into_chunks` with the production tokenizer and sequence length."""
    tokenizer = read_tokenizer_json(TOKENIZER_FILE, tokenizer_dir)
    return tokenize_into_chunks(
        docs, tokenizer, capacity=SEQUENCE_TOKENS, end_id=EOS_TOKEN_ID, by_word=True
    )


def train_corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on a corpus, excluding the held-out labels."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        f"NOT {HOLDOUT_PREDICATE}"
    )
    return train_toxicity_model(read_corpus_table(spark, data_dir, "documents"), labels)


@cache
def starter_secret_model(spark: SparkSession) -> SecretModel:
    """Return the model trained on synthetic findings, which is the same for every corpus."""
    return train_secret_model(generate_example_findings(spark))


def _format_spans(spans: Column) -> Column:
    """Format spans as `kind:start:end`, sorted by start and kind.

    An assignment's span covers the whole assignment, including the variable name.
    """

    def to_sortable_entry(span: Column) -> Column:
        kind, start = span["kind"], span["whole_start"]
        label = concat_ws(":", kind, start, span["end"]).alias("label")
        return struct(start, array_position(lit(list(SECRET_KINDS)), kind), label)

    return array_join(sort_array(transform(spans, to_sortable_entry))["label"], ",")
