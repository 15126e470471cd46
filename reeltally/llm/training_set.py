"""Write a training set one table at a time, so a failed job can resume after the last completed table."""

import hashlib
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reeltally.llm.packing import assemble_sequences
from reeltally.llm.queries import read_table, token_pieces
from reeltally.sources import files, tables

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def write_training_set(
    spark: SparkSession, data_dir: str, output: str, stages: Sequence[tuple[str, Stage]]
) -> dict[str, DataFrame]:
    """Run ``documents`` through the named cleaning ``stages``, pack the result and return the tables by name.

    Writes one Parquet table per stage under ``output``, followed by ``pieces``, which maps documents to sequences, and
    the padded ``sequences``. Each table is written atomically and existing tables are reused as is, so use a new
    directory whenever the input changes. A directory started with a different input path or stages is rejected.
    """
    run_hash = hashlib.sha256(
        "\n".join([data_dir.rstrip("/"), *(name for name, _ in stages)]).encode()
    ).hexdigest()
    if (
        files.setting(
            spark,
            output,
            "_recipe",
            None if files.list_children(spark, output) else run_hash,
        )
        != run_hash
    ):
        raise ValueError(
            f"{output} holds something other than this training set; use a new folder"
        )

    output_tables: dict[str, DataFrame] = {}

    def get_or_create(name: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        path = f"{output}/{name}"
        if not files.exists(spark, path):
            _save_atomically(build_df(), path, f"{output}/_drafts")
        output_tables[name] = spark.read.parquet(path)
        return output_tables[name]

    docs = read_table(spark, data_dir, "documents")
    for name, stage in stages:
        docs = get_or_create(name, partial(stage, spark, docs, data_dir))
    get_or_create(
        "sequences",
        partial(
            assemble_sequences, get_or_create("pieces", partial(token_pieces, docs))
        ),
    )
    return output_tables


def _save_atomically(df: DataFrame, path: str, staging_root: str) -> None:
    staging_dir = files.ScratchFolder(df.sparkSession, staging_root)
    try:
        tables.save(df, f"{staging_dir.path}/rows")
        files.move(df.sparkSession, f"{staging_dir.path}/rows", path)
    finally:
        staging_dir.discard()
