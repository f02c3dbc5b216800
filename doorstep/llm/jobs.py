"""Corpus jobs. Each takes a SparkSession and a directory of `<table>.parquet` inputs, and returns one DataFrame."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.functions.sql import exprs, create_local_df
from doorstep.llm.chat import turns_to_events, format_chats
from doorstep.llm.decontamination import find_benchmark_items
from doorstep.llm.embedding_duplicates import cluster_duplicate_embeddings
from doorstep.llm.expressions import in_fold
from doorstep.llm.hard_negatives import mine_hard_negatives
from doorstep.llm.language_id import detect_language, train_language_model
from doorstep.llm.language_model import score_documents
from doorstep.llm.lexical_search import rank_documents
from doorstep.llm.licenses import PHRASE_TEMPLATES, scan_licenses
from doorstep.llm.mixing import mix_sources
from doorstep.llm.near_duplicates import NearDuplicateConfig, cluster_near_duplicates
from doorstep.llm.neighbours import find_nearest_neighbours
from doorstep.llm.quality import quality_score, train_quality_model
from doorstep.llm.tables import read_corpus, read_documents
from doorstep.llm.url_rules import RULE_SCHEMA, apply_url_rules

# Minimum score for a document to be classified as high quality.
MIN_QUALITY = 0.3

# Predicates that select the nearest-neighbour query vectors and the anchors for triple mining.
IS_QUERY = "vec_id % 20 = 0"
IS_ANCHOR = "vec_id % 50 = 0"

# Default URL policy, as (verdict, host, path) tuples.
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the position of each document segment in the training order, with small sources upweighted."""
    return mix_sources(read_corpus(spark, input_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity of 0.85 and flag the one to keep in each cluster."""
    return cluster_near_duplicates(
        read_documents(spark, input_dir), NearDuplicateConfig(threshold=0.85)
    ).drop("n_rows")


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag documents containing at least half of a benchmark item, with the item ids and maximum containment."""
    matches_df = find_benchmark_items(
        read_documents(spark, input_dir), read_corpus(spark, input_dir, "benchmark")
    )
    item_ids_expr = "array_join(sort_array(collect_list(item_id)), ',') AS item_ids"
    contaminated_df = matches_df.groupBy("doc_id").agg(
        *exprs("count(*) AS n_items", "max(containment) AS containment", item_ids_expr)
    )
    return (
        read_corpus(spark, input_dir, "documents")
        .select("doc_id")
        .join(contaminated_df, "doc_id", "left")
        .fillna({"n_items": 0, "containment": 0.0, "item_ids": ""})
        .selectExpr(
            "doc_id",
            "n_items > 0 AS contaminated",
            "n_items",
            "containment",
            "item_ids",
        )
    )


def license_notices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise each document's license matches: exact base phrase positions, all labels and the highest similarity."""
    scanned_df = scan_licenses(read_documents(spark, input_dir))
    return scanned_df.selectExpr(
        "*", f"filter(spans, span -> span.template < {len(PHRASE_TEMPLATES)}) AS base"
    ).selectExpr(
        "doc_id",
        "n_words",
        "cast(size(base) AS bigint) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(spans.label)), ',') AS labels",
        "coalesce(array_max(spans.similarity), 0D) AS score",
    )


def formatted_conversations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format conversations as training text, with their loss mask spans."""
    return format_chats(
        turns_to_events(read_corpus(spark, input_dir, "conversations")), divided=True
    )


def near_duplicate_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each vector's link count, cluster and keep flag, at a cosine similarity of 0.98 within its label."""
    return cluster_duplicate_embeddings(read_corpus(spark, input_dir, "embeddings"))


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each page's host and path, the matching rule from `URL_RULES`, and the verdict."""
    return apply_url_rules(
        read_corpus(spark, input_dir, "pages"),
        create_local_df(spark, URL_RULES, RULE_SCHEMA),
    ).drop("url")


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language and count its language spans. A quarter is held out of training."""
    documents = read_documents(spark, input_dir)
    is_held_out = in_fold(2, 4)
    model = train_language_model(documents.filter(f"NOT {is_held_out}"))
    return documents.select(
        "doc_id", detect_language("text", model).alias("found")
    ).selectExpr(
        "doc_id",
        f"{is_held_out} AS held_out",
        "found.lang AS lang_pred",
        "found.score",
        "size(found.spans) AS n_spans",
    )


def language_model_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model of the corpus. A seventh is held out of training."""
    return score_documents(
        read_documents(spark, input_dir), training=f"NOT {in_fold(2, 7)}"
    )


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label. A fifth of the labels is held out of training."""
    documents = read_documents(spark, input_dir)
    is_held_out = in_fold(0, 5)
    model = train_quality_model(
        documents, read_corpus(spark, input_dir, "labels").filter(f"NOT {is_held_out}")
    )
    return documents.select(
        "doc_id", quality_score("text", model).alias("score")
    ).selectExpr(
        "doc_id",
        f"{is_held_out} AS held_out",
        "score",
        f"cast(score >= {MIN_QUALITY}D AS int) AS predicted",
    )


def benchmark_search_results(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    return rank_documents(
        read_documents(spark, input_dir), read_corpus(spark, input_dir, "benchmark")
    )


def embedding_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the 20 approximate nearest neighbours by inner product for every 20th vector."""
    embeddings = read_corpus(spark, input_dir, "embeddings")
    return find_nearest_neighbours(embeddings, embeddings.filter(IS_QUERY))


def training_triples(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top 5 positives, with 3 hard negatives each, for every 50th vector."""
    return mine_hard_negatives(read_corpus(spark, input_dir, "embeddings"), IS_ANCHOR)
