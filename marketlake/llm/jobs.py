"""Jobs that run the operators on a corpus folder's tables with production settings.

Most jobs return ids, counts and digests rather than texts or tokens, so that two runs can be
compared cheaply. Vocabulary files are read from `tokenizers`, which defaults to `TOKENIZER_DIR`.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.chat import format_conversations
from marketlake.llm.corpus import read_corpus_table, tokenizer_file
from marketlake.llm.exact_dedup import label_exact_duplicates
from marketlake.llm.jaccard_join import jaccard_components
from marketlake.llm.licenses import scan_licenses
from marketlake.llm.neighbours import nearest_neighbours
from marketlake.llm.packing import pack_by_retrieval
from marketlake.llm.pieces import decode_ids, encode_with_offsets
from marketlake.llm.token_store import read_token_store, write_token_store
from marketlake.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity
from marketlake.llm.url_filter import ALLOW, BLOCK, classify_urls
from marketlake.sources.summaries import create_summary_df
from marketlake.workspace import make_unique_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"

# Default URL filter rules as (host, path, verdict).
SITE_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    return nearest_neighbours(
        embeddings.filter(F.col("vec_id") % 20 == 0), embeddings, k=20
    )


def build_packing_plan(
    documents: DataFrame, tokenizers: str | None = None
) -> DataFrame:
    """Pack `documents` into 2,048-token sequences and return each chunk's position and checksum."""
    chunks = pack_by_retrieval(
        documents, tokenizer_file(WORD_TOKENIZER, tokenizers), end_id=1
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "seed_score",
    )


def packed_documents(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Run `build_packing_plan` on all documents."""
    return build_packing_plan(read_corpus_table(spark, folder, "documents"), tokenizers)


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return jaccard_components(read_corpus_table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licences declared in each document."""
    return scan_licenses(read_corpus_table(spark, folder, "documents"))


def piece_round_trip(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Round-trip documents through SentencePiece, returning digests and token and byte counts."""
    model = tokenizer_file(PIECE_MODEL, tokenizers)
    encoded = encode_with_offsets(read_corpus_table(spark, folder, "documents"), model)
    spanned_bytes = F.coalesce(
        F.try_element_at("ends", F.lit(-2)) - F.col("begins")[0], F.lit(0)
    )
    with_spans = encoded.select(
        "doc_id", "ids", spanned_bytes.cast("bigint").alias("spanned_bytes")
    )
    return decode_ids(with_spans, model).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "spanned_bytes",
    )


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Label each document with its exact-duplicate group and whether deduplication keeps it."""
    labelled = label_exact_duplicates(read_corpus_table(spark, folder, "documents"))
    return labelled.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def chat_transcripts(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Format all conversations as text, with loss masks and token counts."""
    turns = read_corpus_table(spark, folder, "conversations")
    return format_conversations(turns, tokenizer_file(BYTE_TOKENIZER, tokenizers))


def stored_tokens(
    spark: SparkSession,
    folder: str,
    path: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write all documents to a new token store, then read back and return its index."""
    path = path or make_unique_path(spark, "tokens")
    documents = read_corpus_table(spark, folder, "documents")
    write_token_store(
        documents, path, tokenizer_file(BYTE_TOKENIZER, tokenizers), end_id=0
    )
    return (
        read_token_store(spark, path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def page_verdicts(
    spark: SparkSession,
    folder: str,
    site_rules: Iterable[tuple[str, str, str]] = SITE_RULES,
) -> DataFrame:
    """Classify each page's URL against `site_rules`. Unmatched pages are allowed."""
    rules = create_summary_df(
        spark, site_rules, "host STRING, path STRING, verdict STRING"
    )
    return classify_urls(read_corpus_table(spark, folder, "pages"), rules)


def is_held_out() -> Column:
    """Return a predicate for the 25% holdout split used to evaluate the toxicity model."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train the toxicity model on the corpus labels, excluding the holdout split."""
    labels = read_corpus_table(spark, folder, "labels").filter(~is_held_out())
    return fit_toxicity(read_corpus_table(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity and flag scores at or above the 0.3 threshold."""
    scores = train_toxicity_model(spark, folder).score(
        read_corpus_table(spark, folder, "documents")
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)
