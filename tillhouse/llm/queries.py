"""Queries that run each operator on a full input table with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from tillhouse.llm.capture_index import capture_histories
from tillhouse.llm.columns import to_utf8_bytes
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.piece_sampling import sample_pieces
from tillhouse.llm.pseudo_likelihood import MaskedLanguageModel, train_language_model
from tillhouse.llm.sharding import write_shards
from tillhouse.llm.simhash import near_duplicate_groups
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.top_k import quantize, top_inner_products
from tillhouse.llm.toxicity import (
    ToxicityModel,
    sample_labelled_documents,
    train_toxicity,
)
from tillhouse.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from tillhouse.llm.warc import read_records, resolve_revisits, write_archives
from tillhouse.sources.inputs import input_path
from tillhouse.sources.workspace import create_work_folder

URL_RULES = (
    Rule(BLOCK, "net"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
CONTEXT_TOKENS = 4096
NUM_NEIGHBOURS = 20
QUERY_SAMPLE_INTERVAL = 20


def read_table(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read an input table: ``documents``, ``pages``, ``labels``, ``benchmark`` or ``embeddings``."""
    return spark.read.parquet(input_path(input_dir, table))


def archived_pages(
    spark: SparkSession, input_dir: str, folder: str | None = None
) -> DataFrame:
    """Archive the pages as WARC, read them back, and list each capture from the merged index."""
    folder = folder or create_work_folder(spark, "warc").path
    write_archives(read_table(spark, input_dir, "pages"), folder)
    captures_df = resolve_revisits(
        capture_histories(read_records(spark, folder, with_payload=False))
    )
    payload_columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return captures_df.select(
        *payload_columns, "url_key", "timestamp", "position", "capture_number"
    )


def sharded_documents(
    spark: SparkSession,
    input_dir: str,
    folder: str | None = None,
    *,
    shards: int = NUM_SHARDS,
    seed: int = 0,
) -> DataFrame:
    """Shuffle documents into shards balanced by row count and return a manifest of written rows."""
    folder = folder or create_work_folder(spark, "shards").path
    sharded_df = write_shards(
        read_table(spark, input_dir, "documents"), folder, shards, seed=seed
    )
    return sharded_df.select(
        "doc_id",
        (
            octet_length(to_utf8_bytes("text")).cast("long") + RECORD_OVERHEAD_BYTES
        ).alias("size"),
        crc32(to_utf8_bytes("text")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by applying the rules to its URL and aliases."""
    return classify_urls(read_table(spark, input_dir, "pages"), URL_RULES)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the one-third holdout split used for evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def fit_toxicity_model(spark: SparkSession, input_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the holdout split."""
    labels_df = read_table(spark, input_dir, "labels").filter(~is_held_out())
    return train_toxicity(
        sample_labelled_documents(read_table(spark, input_dir, "documents"), labels_df)
    )


def toxicity_scores(
    spark: SparkSession,
    input_dir: str,
    *,
    load_from: str | None = None,
    save_to: str | None = None,
) -> DataFrame:
    """Score every document for toxicity using a saved model or one trained on the labels."""
    model = (
        ToxicityModel.load(spark, load_from)
        if load_from
        else fit_toxicity_model(spark, input_dir)
    )
    if save_to:
        model.save(spark, save_to)
    scored_df = model.score(read_table(spark, input_dir, "documents"))
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def benchmark_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, with a count and digest of the matched items."""
    docs_df, benchmark_df = (
        read_table(spark, input_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs_df, benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def language_model_scores(
    spark: SparkSession,
    input_dir: str,
    *,
    load_from: str | None = None,
    save_to: str | None = None,
) -> DataFrame:
    """Score each document's pseudo-likelihood using a saved model or one trained on the corpus."""
    docs_df = read_table(spark, input_dir, "documents")
    model = (
        MaskedLanguageModel.load(spark, load_from)
        if load_from
        else train_language_model(docs_df)
    )
    if save_to:
        model.save(spark, save_to)
    scored_df = model.score(docs_df)
    return scored_df.select(
        "doc_id", "n_tokens", "pseudo_log_likelihood", "pseudo_perplexity"
    )


def nearest_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th id, excluding self-matches."""
    vectors_df = read_table(spark, input_dir, "embeddings").select(
        "vec_id", quantize("embedding")
    )
    queries_df = vectors_df.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return top_inner_products(vectors_df, queries_df, NUM_NEIGHBOURS)


def document_token_counts(
    spark: SparkSession, input_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    return count_tokens(read_table(spark, input_dir, "documents"), model_path).select(
        "doc_id",
        octet_length(to_utf8_bytes("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def sampled_segmentations(
    spark: SparkSession, input_dir: str, model_path: str | None = None, *, seed: int = 0
) -> DataFrame:
    """Sample a segmentation of each document and report whether it decodes to the original text."""
    sampled_df = sample_pieces(
        read_table(spark, input_dir, "documents"), model_path, seed=seed
    )
    return sampled_df.select("doc_id", "piece_ids", "n_pieces", "lossless")


def simhash_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_table(spark, input_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )
