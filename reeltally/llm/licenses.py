"""Detect each file's licence from its own notice, falling back to the nearest licence file up the directory tree.

Passages are matched to templates by the cosine similarity of sparse TF-IDF vectors, computed with a join on terms.
Only built-in Spark SQL functions are used, and only passages that could reach the similarity threshold are shuffled.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.llm.license_templates import FALLBACK_LICENSE, TEMPLATES
from reeltally.llm.literals import create_literal_df
from reeltally.operators.joins import null_safe_join
from reeltally.sources.workspace import materialize

_FILE = ["doc_id", "path"]

_COSINE_DIGITS = 6
_LICENSE_FILE = r"(?i)(^|/)(un)?(licen[cs]e|copying|copyright)([-_][^/.]+(\.\d+)*)?(\.(txt|md|rst|lesser|lib))?$"
_TERM = r"\p{L}+|\d+(?:\.\d+)*"
# With no licensing terms nearby, treat "mit" as German for "with", unless it is upper case and its neighbours are not.
_PLAIN_MIT = (
    r"(?s)(?:[Mm]it|MIT(?<=\p{Lu}{2}\P{L}{1,4}...)(?=\P{L}{1,4}\p{Lu}{2}))(?!\p{L})(?<!\p{L}...)"
    r"(?<!(?i:licen[cs]|under ).{0,40})(?!.{0,40}(?i:licen[cs]))"
)
_PARAGRAPH_BREAK = r"\n[^\p{L}\d\n]*+\n"


def scan_licenses(
    files_df: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_cosine: float = 0.5,
) -> DataFrame:
    """Detect the licence of each ``doc_id, path, text`` row. Paths are ``/``-separated and begin with the repository.

    Returns ``doc_id``, ``path``, ``license``, its ``cosine``, its ``origin`` and the ``license_path`` that declares it.
    The origin is ``own`` if any passage in the text reaches ``min_cosine`` with a template. Otherwise it is
    ``inherited`` from the nearest enclosing directory with a licence file, such as ``LICENSE`` or ``COPYING.txt``.
    If that file matches no template it is ``unrecognised``, since its terms override those further up, and if there is
    no such file it is ``none``. In both cases the licence is null.

    The match with the highest cosine is chosen, with ties broken by licence name. A null text has no notice, and a null
    path inherits nothing. Each input row yields one output row; rows with the same id and path get the same result.
    """
    text = _normalize_case(F.col("text").cast("string"))
    path = F.col("path").cast("string")
    is_license_file = F.coalesce(path.rlike(_LICENSE_FILE), F.lit(False)).alias(
        "is_license_file"
    )
    normalized_df = files_df.select("doc_id", path, is_license_file, text.alias("text"))
    # The index is about the size of the templates, which already fit in driver memory.
    index_df = materialize(_build_template_index(files_df.sparkSession, templates))
    scanned_df = materialize(
        normalized_df.withColumn(
            "passages", _candidate_passages(index_df, min_cosine)
        ).drop("text")
    )

    passages_df = scanned_df.select(*_FILE, F.explode("passages").alias("passage"))
    passage_matches_df = _match_templates(
        passages_df.select("passage").distinct(), index_df, min_cosine
    )
    file_matches_df = null_safe_join(
        passages_df.select(*_FILE, _passage_id()), passage_matches_df, ["passage_id"]
    )
    best_match_df = file_matches_df.groupBy(*_FILE).agg(F.min("match").alias("own"))
    classified_df = materialize(
        null_safe_join(
            scanned_df.drop("passages"), best_match_df, _FILE, "left"
        ).withColumn("folder", _folder())
    )

    joined_df = null_safe_join(
        classified_df, _find_nearest_license_files(classified_df), ["folder"], "left"
    )
    has_own_match = F.col("own").isNotNull()
    nearest_file = F.col("above")
    match = F.coalesce("own", nearest_file["match"])
    origin = (
        F.when(has_own_match, "own")
        .when(match.isNotNull(), "inherited")
        .when(nearest_file.isNotNull(), "unrecognised")
    )
    return joined_df.select(
        *_FILE,
        match["license"].alias("license"),
        (-match["negated_cosine"]).alias("cosine"),
        origin.otherwise("none").alias("origin"),
        F.when(has_own_match, F.col("path"))
        .otherwise(nearest_file["path"])
        .alias("license_path"),
    )


def _normalize_case(text: Column) -> Column:
    """Lowercase the text, first replacing the ordinary word "mit" so it is not confused with the MIT licence."""
    return F.lower(F.regexp_replace(text, _PLAIN_MIT, "plainmit"))


def _candidate_passages(index_df: DataFrame, min_cosine: float) -> Column:
    """Return the lines and paragraphs that could match a template, plus the full text for a licence file."""
    text = F.col("text")
    passages = _within_reach(
        F.array_union(F.split(text, "\n"), F.split(text, _PARAGRAPH_BREAK)),
        index_df,
        min_cosine,
    )
    full_text = F.array_compact(F.array(F.when(F.col("is_license_file"), text)))
    return F.array_union(F.coalesce(passages, F.array()), full_text)


def _within_reach(passages: Column, index_df: DataFrame, min_cosine: float) -> Column:
    """Filter out the ``passages`` that cannot reach ``min_cosine`` with any template.

    Each cosine is computed within the row, counting out-of-vocabulary terms only once. This leaves the dot products
    unchanged and can only reduce the passage's norm, so the result is an upper bound on the true cosine.
    """
    # Spark map lookups are linear scans, so put the most frequent terms first.
    entries = sorted(
        index_df.collect(), key=lambda entry: (-len(entry.postings), entry.term)
    )
    template_ids = sorted(
        {posting.template for entry in entries for posting in entry.postings}
    )
    dense_index = {}
    for term, idf, postings in entries:
        products = {posting.template: idf * posting.unit_weight for posting in postings}
        dense_index[term] = {
            "idf": idf,
            "products": [products.get(template_id, 0) for template_id in template_ids],
        }
    vocabulary = F.from_json(
        F.lit(json.dumps(dense_index)),
        "map<string, struct<idf: double, products: array<double>>>",
    )

    def accumulate_term(acc: Column, term: Column) -> Column:
        dots = F.zip_with(
            acc["dots"],
            term["entry"]["products"],
            lambda dot, product: dot + term["tf"] * product,
        )
        squared_norm = acc["square"] - 1 + (term["tf"] * term["entry"]["idf"]) ** 2
        return F.struct(dots.alias("dots"), squared_norm.alias("square"))

    def meets_threshold(acc: Column) -> Column:
        return F.array_max(acc["dots"]) > (min_cosine - 10**-_COSINE_DIGITS) * F.sqrt(
            acc["square"]
        )

    def could_match(terms: Column) -> Column:
        def build_term_stats(term: Column) -> Column:
            tf = _tf(F.size(terms) - F.size(F.array_remove(terms, term)))
            return F.struct(tf.alias("tf"), vocabulary[term].alias("entry"))

        # Each distinct term starts at the minimum weight, 1, which is replaced by the actual weight for template terms.
        zeros = F.array_repeat(F.lit(0.0), len(template_ids))
        squared_norm = F.size(F.array_distinct(terms)).cast("double")
        term_stats = F.transform(
            F.array_intersect(F.map_keys(vocabulary), terms), build_term_stats
        )
        return F.aggregate(
            term_stats,
            F.struct(zeros.alias("dots"), squared_norm.alias("square")),
            accumulate_term,
            meets_threshold,
        )

    # The single-element array binds the terms to a lambda variable, so they are extracted only once.
    return F.filter(
        passages,
        lambda passage: F.exists(F.array(_extract_terms(passage)), could_match),
    )


def _tf(count: Column) -> Column:
    return 1 + F.log(count)


def _extract_terms(text: Column | str) -> Column:
    return F.regexp_extract_all(text, F.lit(_TERM), 0)


def _passage_id() -> Column:
    return F.unhex(F.sha2("passage", 256)).alias("passage_id")


def _term_frequencies(df: DataFrame, key_cols: Sequence[str], text: str) -> DataFrame:
    """Return each text's sparse vector: one row per term, with its sublinear term frequency ``tf``."""
    terms_df = df.select(*key_cols, F.explode(_extract_terms(text)).alias("term"))
    return terms_df.groupBy(*terms_df.columns).agg(_tf(F.count("*")).alias("tf"))


def _build_template_index(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Build an inverted index with each term's ``idf`` across licences and its L2-normalized weight per template."""
    texts = [(name, text) for name, variants in templates.items() for text in variants]
    texts += [(name, f"SPDX-License-Identifier: {name}") for name in templates]
    rows = [(template_id, name, text) for template_id, (name, text) in enumerate(texts)]
    templates_df = create_literal_df(
        spark, rows, "template: int, license: string, text: string"
    )
    tf_df = _term_frequencies(
        templates_df.withColumn("text", _normalize_case(F.col("text"))),
        ["template", "license"],
        "text",
    )
    idf_df = tf_df.groupBy("term").agg(
        _idf(F.count_distinct("license"), len(templates)).alias("idf")
    )
    tfidf_df = tf_df.join(idf_df, "term").withColumn(
        "weight", F.col("tf") * F.col("idf")
    )
    norms_df = tfidf_df.groupBy("template").agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm")
    )
    posting = F.struct(
        "template", "license", (F.col("weight") / F.col("norm")).alias("unit_weight")
    )
    return (
        tfidf_df.join(norms_df, "template")
        .groupBy("term", "idf")
        .agg(F.collect_list(posting).alias("postings"))
    )


def _idf(licenses_with_term: Column, num_licenses: int) -> Column:
    return 1 + F.log((1 + num_licenses) / (1 + licenses_with_term))


def _match_templates(
    passages_df: DataFrame, index_df: DataFrame, min_cosine: float
) -> DataFrame:
    """Return each passage's best ``match``, as a struct that sorts better matches first."""
    keyed_df = passages_df.select(_passage_id(), "passage")
    terms_df = _term_frequencies(keyed_df, ["passage_id"], "passage").join(
        F.broadcast(index_df), "term", "left"
    )
    # Out-of-vocabulary terms, such as names or years, don't distinguish licences, so weight them like terms in all.
    tfidf_df = terms_df.withColumn(
        "weight", F.col("tf") * F.coalesce("idf", F.lit(1.0))
    )
    norms_df = tfidf_df.groupBy("passage_id").agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm")
    )
    weight_pairs = tfidf_df.select("passage_id", "weight", F.inline("postings"))
    weight_pairs = weight_pairs.groupBy("passage_id", "template", "license")
    dot_products_df = weight_pairs.agg(
        F.sum(F.col("weight") * F.col("unit_weight")).alias("dot")
    ).join(norms_df, "passage_id")
    cosine = F.round(F.col("dot") / F.col("norm"), _COSINE_DIGITS)
    is_fallback = (F.col("license") == FALLBACK_LICENSE).alias("is_fallback")
    match = F.struct(is_fallback, (-cosine).alias("negated_cosine"), "license")
    return (
        dot_products_df.filter(cosine >= min_cosine)
        .groupBy("passage_id")
        .agg(F.min(match).alias("match"))
    )


def _folder() -> Column:
    """Return the path up to and including its last ``/``, or an empty string for a top-level file."""
    return F.left(
        "path", F.length("path") - F.length(F.substring_index("path", "/", -1))
    )


def _find_nearest_license_files(files_df: DataFrame) -> DataFrame:
    """Find the best licence file in each ``folder`` or its nearest ancestor that has one, as column ``above``."""
    license_file = F.struct(
        F.col("own").isNull().alias("unrecognised"), F.col("own").alias("match"), "path"
    )
    license_folders = files_df.filter("is_license_file").groupBy(
        F.col("folder").alias("ancestor")
    )
    license_folders = license_folders.agg(F.min(license_file).alias("above"))
    # Join distinct folders rather than files, so the join size scales with a repository's folder count.
    segments = F.split("folder", "/")
    depth = F.explode(F.sequence(F.lit(0), F.array_size(segments) - 1))
    depths_df = files_df.select("folder").distinct().withColumn("depth", depth)
    ancestor = F.array_join(
        F.array_append(F.slice(segments, 1, F.col("depth")), ""), "/"
    )
    candidates_df = null_safe_join(
        depths_df.withColumn("ancestor", ancestor), license_folders, ["ancestor"]
    )
    return candidates_df.groupBy("folder").agg(
        F.max_by("above", "depth").alias("above")
    )
