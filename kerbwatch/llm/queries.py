"""Predefined queries of the form ``query(spark, data_dir)``, each running one operator on a full table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, crc32, expr, sha2, size, sort_array

from kerbwatch.llm.corpus import in_fold
from kerbwatch.llm.decontamination import find_leaks
from kerbwatch.llm.jaccard_join import find_near_duplicate_groups
from kerbwatch.llm.language_id import fit_language_identifier
from kerbwatch.llm.line_dedup import remove_repeated_chunks
from kerbwatch.llm.lm_scoring import fit_language_model
from kerbwatch.llm.nearest import find_nearest_neighbours
from kerbwatch.llm.packing import pack_pieces
from kerbwatch.llm.suffix_dedup import remove_repeated_substrings
from kerbwatch.llm.tokens import tokenize_into_pieces
from kerbwatch.llm.toxicity import fit_toxicity_scorer
from kerbwatch.llm.url_filters import ALLOW, BLOCK, RULE_SCHEMA, apply_url_rules
from kerbwatch.operators.joins import shuffled
from kerbwatch.session import create_small_dataframe

SEQUENCE_TOKENS = 1024
END_ID = 2

URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _removal_counts() -> list[Column]:
    return [
        expr(
            "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
        ).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
    ]


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding one of four folds out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    predictions = fit_language_identifier(docs.where(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences; return each piece's position and a checksum of its token ids."""
    pieces = tokenize_into_pieces(
        read_table(spark, data_dir, "documents"), SEQUENCE_TOKENS, END_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, holding the labels of one of four folds out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    scorer = fit_toxicity_scorer(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return scorer.score(docs, threshold=0.3).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark item ids and maximum item coverage."""
    docs = read_table(spark, data_dir, "documents")
    leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark")).groupBy("doc_id")
    leak_stats = leaks.agg(
        F.max("coverage").alias("coverage"),
        sort_array(collect_list("item_id")).alias("items"),
    )
    return (
        docs.select("doc_id")
        .join(shuffled(leak_stats), "doc_id", "left")
        .selectExpr(
            "doc_id",
            "items IS NOT NULL AS contaminated",
            "ifnull(coverage, 0) AS coverage",
            "ifnull(items, array()) AS item_ids",
        )
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five approximate nearest neighbours of every vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.where("vec_id % 50 = 0"), k=5
    ).orderBy("query_id", "rank")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen multi-line chunks; return each document's remaining text and removal counts."""
    deduplicated = remove_repeated_chunks(read_table(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "text", "n_bytes", *_removal_counts())


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using three-word shingles and a Jaccard threshold of 0.9."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen substrings of at least 100 bytes; return removal counts and a hash of what remains."""
    deduplicated = remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=100
    )
    return deduplicated.select(
        "doc_id", "n_bytes", *_removal_counts(), sha2("kept", 256).alias("kept_sha256")
    )


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's log probability, holding one of seven folds out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 7)
    scored = fit_language_model(docs.where(~held_out)).score(docs)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def url_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's filter decision under ``URL_RULES``."""
    return apply_url_rules(
        read_table(spark, data_dir, "pages"),
        create_small_dataframe(spark, URL_RULES, RULE_SCHEMA),
    )
