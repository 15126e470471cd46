"""Allow or block pages by URL rules, using a single equi-join regardless of the number of rules.

A rule is an *expression* of the form host + path. Each URL is expanded into candidate expressions that combine its
host suffixes with its path prefixes. The join key is a short prefix of the expression's SHA-256 digest. Matches are
verified against the full digest, and the longest matching rule takes precedence.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.llm.batches import unique_column_name
from reeltally.operators.joins import null_safe_join
from reeltally.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_URL = r"://([^/?#]*)([^?#]*)"
_RULE_OVERHEAD_BYTES = 100


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    prefix_bytes: int = 4,
    broadcast_bytes: int = 32 << 20,
) -> DataFrame:
    """Add the ``host``, ``path``, best matching ``rule`` (if any) and ``verdict`` for each ``url``.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased. The path continues
    to the next ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all subdomains when its path
    is a prefix of the URL's path. The longest rule wins, with ties going to block rules and then to the longer host.
    Unmatched URLs get the ``default`` verdict. A null rule path is treated as empty, and rules with no host or an
    unknown verdict are ignored. Rules are broadcast only if their estimated size is at most ``broadcast_bytes``. Each
    row of ``pages`` is returned exactly once.
    """
    if not 1 <= prefix_bytes <= 7:
        raise ValueError("prefix_bytes must be from 1 to 7")
    host, path = (
        F.coalesce(F.regexp_extract("url", _URL, group), F.lit("")) for group in (1, 2)
    )
    parsed = pages.withColumns({"host": _lower_ascii(host), "path": path})

    rules = materialize(_prepare_rules(rules))
    estimated_size = F.sum(F.octet_length("decision.rule") + _RULE_OVERHEAD_BYTES)
    rule_bytes, shapes = rules.agg(estimated_size, F.collect_set("shape")).first()
    rule_lookup = rules.select(
        _prefix("digest", prefix_bytes),
        F.col("digest").alias("rule_digest"),
        "decision",
    )
    rule_lookup = (
        F.broadcast(rule_lookup)
        if (rule_bytes or 0) <= broadcast_bytes
        else rule_lookup
    )

    candidates = _hash_url_expressions(parsed.select("host", "path"), shapes).select(
        "*", _prefix("digest", prefix_bytes)
    )
    verified_match = F.when(F.col("digest") == F.col("rule_digest"), F.col("decision"))
    match_col = unique_column_name(parsed, "winner")
    matches = (
        candidates.join(rule_lookup, "prefix")
        .groupBy("host", "path")
        .agg(F.max(verified_match).alias(match_col))
    )
    result_cols = {
        "rule": F.col(match_col)["rule"],
        "verdict": F.coalesce(F.col(match_col)["verdict"], F.lit(default)),
    }
    return (
        null_safe_join(parsed, matches, ["host", "path"], "left")
        .withColumns(result_cols)
        .drop(match_col)
    )


def _prepare_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate valid rules, returning each digest, shape (host label count, path length) and top-ranked decision."""
    host = _lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    rule = F.concat(host, path)
    labels = F.size(F.split(host, r"\."))
    precedence = [
        F.length(rule).alias("length"),
        (F.col("verdict") == BLOCK).alias("blocks"),
        labels.alias("labels"),
    ]
    return (
        rules.filter((F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK))
        .groupBy(
            _digest(host, path).alias("digest"),
            F.array(labels, F.length(path)).alias("shape"),
        )
        .agg(
            F.max(F.struct(*precedence, rule.alias("rule"), "verdict")).alias(
                "decision"
            )
        )
    )


def _hash_url_expressions(urls: DataFrame, shapes: list[list[int]]) -> DataFrame:
    """Hash each URL's candidate expressions. Only shapes used by a rule are generated, since no others can match."""
    shapes_array = F.from_json(F.lit(str(sorted(shapes))), "array<array<int>>")
    exploded = urls.withColumn("labels", F.split("host", r"\.")).withColumn(
        "shape", F.explode(shapes_array)
    )
    num_labels = F.col("shape")[0]
    path_len = F.col("shape")[1]
    suffix = F.array_join(F.slice("labels", -num_labels, num_labels), ".")
    prefix = F.substring("path", 1, path_len)
    candidates = exploded.filter(
        (num_labels <= F.size("labels")) & (path_len <= F.length("path"))
    )
    return candidates.select("host", "path", _digest(suffix, prefix).alias("digest"))


def _digest(host: Column, path: Column) -> Column:
    # Hosts never contain "#", so distinct (host, path) pairs cannot concatenate to the same string.
    return F.unhex(F.sha2(F.concat(host, F.lit("#"), path), 256))


def _prefix(digest_col: str, prefix_bytes: int) -> Column:
    return (
        F.conv(F.hex(F.substring(digest_col, 1, prefix_bytes)), 16, 10)
        .cast("long")
        .alias("prefix")
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
