"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels``
and ``benchmark`` tables. Every stage except the last preserves its input columns. From the second
stage on, rows with a null ``doc_id`` are dropped and the rest are deduplicated by ``doc_id``,
keeping the row whose text sorts last.

    spark-submit corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, crc32

from kerbwatch.llm.corpus import exclude_documents
from kerbwatch.llm.decontamination import decontaminate
from kerbwatch.llm.jaccard_join import find_near_duplicate_groups
from kerbwatch.llm.line_dedup import deduplicate_document_chunks
from kerbwatch.llm.packing import assemble_sequences, pack_pieces
from kerbwatch.llm.queries import END_ID, SEQUENCE_TOKENS, read_table
from kerbwatch.llm.tokens import tokenize_into_pieces
from kerbwatch.llm.toxicity import fit_toxicity_scorer
from kerbwatch.session import build_session
from kerbwatch.staging import Staging


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    scorer = fit_toxicity_scorer(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return scorer.keep_clean(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate multi-line chunks, drop documents left blank, and recompute ``n_chars``."""
    deduped_df = deduplicate_document_chunks(docs)
    return (
        deduped_df.withColumn("n_chars", char_length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles)."""
    groups = find_near_duplicate_groups(docs, shingle_words=5, threshold=0.8)
    return exclude_documents(docs, groups.where("doc_id <> component_id"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of any benchmark item in ``sf_dir``."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's pieces with their token ``ids``, checksum and position in a sequence."""
    pieces = tokenize_into_pieces(docs, SEQUENCE_TOKENS, END_ID)
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")), SEQUENCE_TOKENS)


PIPELINE_STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, staging intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, packing_stage) = PIPELINE_STAGES
    with Staging(spark) as staging:
        for _, stage in filter_stages:
            docs = staging.temporary(stage(spark, docs, sf_dir))
        return staging.result(packing_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="folder of the Parquet tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.tables)).write.parquet(args.output)


if __name__ == "__main__":
    main()
