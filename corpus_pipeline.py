"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. All but the last preserve the columns of ``docs``. The first stage filters
out null and empty texts, and the second deduplicates rows. When run standalone, a stage handles such rows the same
way as its operator in ``reeltally.llm``, and returns an empty result for empty input.

When run as a script, it writes each stage's output and the packed sequences, and can resume after a failure.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.llm import decontamination, near_duplicates, quality, repeats
from reeltally.llm.queries import packing_manifest, read_table
from reeltally.llm.training_set import write_training_set
from reeltally.session import build_session
from reeltally.sources.workspace import materialize, staging

# Targets repeated passages of more than 50 words: 51 words of prose are rarely shorter than this.
MIN_PASSAGE_BYTES = 240


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or do not resemble those labelled good."""
    return quality.drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all passages that occur more than once, and drop documents left blank as a result."""
    deduplicated = repeats.remove_repeats(_wrap_rows(docs), MIN_PASSAGE_BYTES)
    is_edited = F.size("removed_spans") > 0
    return _unwrap_rows(
        deduplicated.filter(~is_edited | F.col("kept_text").rlike(r"\S")),
        is_edited,
        F.col("kept_text"),
    )


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents, and remove benchmark passages from those with only minor overlap."""
    checked = decontamination.decontaminate(
        _wrap_rows(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unwrap_rows(
        checked.filter(~F.col("contaminated")), F.col("n_hit") > 0, F.col("clean_text")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens, and return one row per document chunk."""
    return packing_manifest(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("minhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", remove_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging each stage's output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    with staging(spark) as store:
        for _, stage in STAGES:
            docs = store(stage(spark, docs, sf_dir))
        return materialize(docs)


def main(argv: Sequence[str] | None = None) -> None:
    """Write a training set and print the row count of each table."""
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="the folder with the documents, labels and benchmark tables",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="a new folder, or that of an unfinished run to resume",
    )
    args = parser.parse_args(argv)
    for name, table in write_training_set(
        build_session(), args.data, args.output, STAGES[:-1]
    ).items():
        print(f"{name}: {table.count()} rows")


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the operator's input columns and nest the original in a ``row`` struct to avoid name collisions."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def _unwrap_rows(wrapped: DataFrame, is_edited: Column, text: Column) -> DataFrame:
    """Flatten the ``row`` struct, updating ``text`` and ``n_chars`` (if present) for edited rows."""
    row = F.col("row")
    row_schema = wrapped.schema["row"].dataType
    edited_row = row.withField("text", text)
    if "n_chars" in row_schema.names:
        edited_row = edited_row.withField(
            "n_chars", F.length(text).cast(row_schema["n_chars"].dataType)
        )
    return wrapped.select(
        F.when(is_edited, edited_row).otherwise(row).alias("row")
    ).select("row.*")


if __name__ == "__main__":
    main()
