"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and mix.

    python corpus_pipeline.py tables/ out/

Each stage takes the session, the previous stage's output, and the input table directory. It selects only the columns
in the ``documents`` schema, so extra columns are dropped. Every stage returns an empty result for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searoom.llm.decontamination import drop_contaminated
from searoom.llm.jobs import DEFAULT_MIX
from searoom.llm.mixing import build_mix
from searoom.llm.quality_rules import drop_low_quality
from searoom.llm.secrets import redact_secrets
from searoom.llm.simhash import drop_near_duplicates
from searoom.llm.tables import conform_to_schema, read_table
from searoom.session import build_session
from searoom.workspace import new_output_folder


def _to_documents_table(df: DataFrame) -> DataFrame:
    return conform_to_schema(df, "documents")


def _update_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short (including null or empty), too repetitive, or outside their perplexity band."""
    return drop_low_quality(_to_documents_table(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, exact duplicates and repeated rows, keeping one row with the smallest id per group."""
    return drop_near_duplicates(_to_documents_table(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word n-gram with the benchmark. Null and empty texts never match."""
    return drop_contaminated(
        _to_documents_table(docs), read_table(spark, sf_dir, "benchmark")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars``. All rows are kept, even those with null text."""
    return _update_char_counts(redact_secrets(_to_documents_table(docs)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and truncate documents to each source's target share. Adds ``epoch`` and the word count ``taken``.

    Null is treated as a separate source, and documents with no words are dropped.
    """
    return _update_char_counts(build_mix(_to_documents_table(docs), DEFAULT_MIX))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the training mix.

    Each stage writes Parquet to a subdirectory named after it, which is read back for the next stage. The
    subdirectories must not already exist. They go under ``output_dir``, or by default the session's shared directory.
    """
    output_dir = output_dir or new_output_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="the folder that gets the result of each stage")
    arguments = parser.parse_args()
    print(
        run(build_session(), arguments.tables, arguments.output).count(),
        "rows in the mix",
    )
