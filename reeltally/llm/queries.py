"""Predefined ``(spark, data_dir)`` queries that run the corpus operators with production settings.

``data_dir`` contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``conversations``, each stored as
``NAME.parquet``. Queries that can be fully expressed in SQL have a DuckDB equivalent in an adjacent constant.
"""

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.llm import (
    decontamination,
    extraction,
    near_duplicates,
    packing,
    quality,
    repeats,
    sharding,
    urls,
)
from reeltally.llm.literals import create_literal_df
from reeltally.sources.workspace import materialize, new_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
SHARDS = 64

# Each rule is (host, path, verdict).
URL_RULES = (
    ("com", "/", urls.ALLOW),
    ("example.com", "/en/", urls.BLOCK),
    ("www.example.com", "/en/", urls.ALLOW),
    ("net", "/es/", urls.BLOCK),
    ("net", "/fr/", urls.BLOCK),
)

_CASES = f"'{string.ascii_uppercase}', '{string.ascii_lowercase}'"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and return per-document removal counts and a hash of the remaining bytes."""
    deduplicated_docs = repeats.remove_repeats(read_table(spark, data_dir, "documents"))
    n_removed = F.aggregate(
        "removed_spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return deduplicated_docs.select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


URL_VERDICTS_SQL = f"""
    WITH rules(host, path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
    urls AS (
        SELECT page_id, coalesce(translate(regexp_extract(url, '://([^/?#]*)', 1), {_CASES}), '') AS host,
            coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
        FROM pages
    )
    SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
    FROM urls u LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block decision and matching rule for each page's URL."""
    rules = create_literal_df(
        spark, URL_RULES, "host: string, path: string, verdict: string"
    )
    classified_pages = urls.filter_urls(read_table(spark, data_dir, "pages"), rules)
    return classified_pages.select("page_id", "host", "path", "rule", "verdict")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics, anomaly score and ``kept`` flag."""
    docs_with_stats = quality.add_rule_statistics(
        read_table(spark, data_dir, "documents")
    )
    statistics = materialize(
        docs_with_stats.select("doc_id", *quality.STATISTICS, "base_failed")
    )
    model = quality.fit_quality_model(statistics, read_table(spark, data_dir, "labels"))
    base_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    return quality.apply_quality_model(statistics, model).select(
        "doc_id", *base_cols, "kept", "anomaly_score"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, with boilerplate removed."""
    extracted_pages = extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted_pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


NEAR_DUPLICATE_GROUPS_SQL = rf"""
    WITH RECURSIVE words AS (
        SELECT doc_id, regexp_extract_all(translate(text, {_CASES}), '[^\x20\x09-\x0D]+') AS w FROM documents
    ),
    shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id, unnest([array_to_string(w[i + 1:i + 5], ' ') FOR i IN range(greatest(len(w) - 4, 1))]) s
        FROM words WHERE len(w) > 0
    ),
    sizes AS (SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
    links AS MATERIALIZED (
        SELECT one, two
        FROM (
            SELECT a.doc_id AS one, b.doc_id AS two, count(*) AS shared
            FROM shingles a JOIN shingles b USING (s) GROUP BY ALL
        )
        JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = two
        WHERE 100 * shared >= 75 * (a.n + b.n - shared)
    ),
    reached AS (
        SELECT doc_id, doc_id AS other FROM documents UNION SELECT doc_id, two FROM reached JOIN links ON one = other
    )
    SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = component_id AS kept
    FROM reached JOIN sizes USING (doc_id) GROUP BY 1, 2
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is kept as the representative."""
    return near_duplicates.find_near_duplicates(
        read_table(spark, data_dir, "documents")
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shards and return each one's slot and shard as read back from the output."""
    docs = read_table(spark, data_dir, "documents")
    sharded_docs = sharding.write_shards(
        docs, new_folder(spark, "shards"), range(SHARDS)
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return sharded_docs.select("doc_id", "slot", "shard", n_bytes.alias("n_bytes"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize benchmark contamination per document, including overlapping word counts and matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.decontaminate(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packing_manifest(read_table(spark, data_dir, "documents"))


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` and return the pieces with their token ids. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return packing.pack_documents(docs, tokenizer_path, END_OF_DOCUMENT_ID)


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` and return the pieces with a CRC32 checksum in place of their token ids."""
    pieces = token_pieces(docs, tokenizer_dir).withColumn("ids_crc32", F.crc32("ids"))
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
