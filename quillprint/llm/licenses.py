"""License detection by sparse TF-IDF cosine similarity to templates, falling back to the nearest license file."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    explode_outer,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    log,
    max_by,
    sequence,
    size,
    split,
    sqrt,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from quillprint.llm import batches
from quillprint.llm.documents import doc_key
from quillprint.llm.license_notices import ALL_RIGHTS_RESERVED
from quillprint.operators.joins import Measured
from quillprint.sources.workspace import materialize, materialize_as_parquet

MIN_COSINE = 0.8
UNRECOGNIZED = "NOASSERTION"

_TERM_PATTERN = r"\p{L}+|\d+(?:\.\d+)?"
_LICENSE_FILE_PATTERN = (
    r"(?i)^(?:(?:un)?licen[cs]e|copying)(?:[-_][\w.-]*|\.(?:txt|md|rst|lesser))?$"
)
_PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\d\n]*+\n"
_HEADER_END_PATTERN = r"\n(?![ \t]*+(?:#|//|/?\*|--|;|<!--|\r?\n))"
_FILE_KEY_COLUMNS = ["doc_key", "is_license_file"]


def scan_licenses(
    files: DataFrame, templates: DataFrame, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """Return ``doc_id``, ``path``, ``license``, ``cosine`` and ``inherited_from`` for each input row.

    Each file's comment header, paragraphs and lines, plus the full text of license files, are compared with the
    ``templates`` (``license``, ``text``) without truncation. The best match of at least ``min_cosine`` is selected.
    License grants take precedence over "All rights reserved", and ties resolve to the alphabetically first license.
    An unmatched file inherits from the best license file in its own directory or the nearest ancestor that has one,
    and ``inherited_from`` holds that file's path. An unmatched license file gets ``NOASSERTION``, which is also
    inherited. With neither a match nor a license file, all three result columns are null.

    Null and empty texts never match, and a null path never inherits. Duplicate rows get the same result. Input
    columns other than ``doc_id``, ``path`` and ``text`` are ignored.
    """
    path_parts = F.filter(split("path", "/"), lambda part: ~part.isin("", "."))
    annotated = files.select(
        "doc_id", doc_key(), "path", "text", path_parts.alias("names")
    ).withColumns(
        {
            "directory": array_join(
                F.slice("names", 1, greatest(size("names") - 1, lit(0))), "/"
            ),
            "is_license_file": coalesce(
                try_element_at("names", lit(-1)).rlike(_LICENSE_FILE_PATTERN),
                lit(False),
            ),
        }
    )
    matches = Measured.of(
        _find_best_matches(_extract_passages(annotated), templates, min_cosine)
    )
    scanned = materialize_as_parquet(
        matches.join_to(annotated.drop("text", "names"), _FILE_KEY_COLUMNS, "left")
    )
    resolved = Measured.of(_find_nearest_license_files(scanned)).join_to(
        scanned, ["directory"], "left"
    )
    should_inherit = isnull("own") & ~col("is_license_file")
    effective_match = when(should_inherit, col("above.own")).otherwise(col("own"))
    has_license_file = col("is_license_file") | isnotnull("above")
    return resolved.select(
        "doc_id",
        "path",
        coalesce(
            effective_match["license"], when(has_license_file, UNRECOGNIZED)
        ).alias("license"),
        (-effective_match["negated_cosine"]).alias("cosine"),
        when(should_inherit, col("above.path")).alias("inherited_from"),
    )


def _extract_terms(
    known: pa.Array | None, least_known_share: float, texts: pa.Array
) -> list[pa.Array]:
    """Return each text's terms, or an empty list if too few are in ``known``. The regex runs once per distinct word."""
    words = batches.split_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.distinct), rf"({_TERM_PATTERN})|[^\p{{L}}\d]+", r"\1 "
    )
    terms = batches.split_words(normalized)
    ordered_codes = batches.to_list_array(terms.codes, terms.offsets).take(words.codes)
    codes = ordered_codes.flatten().to_numpy()
    offsets = ordered_codes.offsets.to_numpy()[words.offsets]
    sizes = np.diff(offsets)
    if known is not None:
        is_known = pc.is_in(terms.distinct, known).to_numpy(zero_copy_only=False)
        is_candidate = (
            batches.segment_sums(is_known[codes], offsets)
            >= (least_known_share - 1e-8) * sizes
        )
        codes = codes[np.repeat(is_candidate, sizes)]
        sizes = sizes * is_candidate
    return [
        batches.to_list_array(
            terms.distinct.take(codes), batches.sizes_to_offsets(sizes)
        )
    ]


def _explode_terms(
    df: DataFrame, known: pa.Array | None = None, least_known_share: float = 0.0
) -> DataFrame:
    with_terms = batches.map_text_batches(
        df, partial(_extract_terms, known, least_known_share), "term array<string>"
    )
    return with_terms.withColumn("term", explode("term"))


def _extract_passages(files: DataFrame) -> DataFrame:
    header = split("text", _HEADER_END_PATTERN, 2)[0]
    full_text = when(col("is_license_file"), col("text"))
    passages = concat(
        array(header, full_text),
        split("text", _PARAGRAPH_BREAK_PATTERN),
        split("text", "\n"),
    )
    return files.select(
        *_FILE_KEY_COLUMNS, explode_outer(array_distinct(passages)).alias("text")
    )


def _vectorize_templates(templates: DataFrame) -> tuple[DataFrame, int]:
    """Return L2-normalized TF-IDF vectors and the number of distinct templates.

    Vectors are rows of ``template``, ``license``, ``term``, ``idf`` and ``weight``. IDF is computed over the templates,
    the collection being searched, so it favours terms that distinguish licenses. Term frequency is scaled by its
    square root so that a few very common words do not dominate a long text.
    """
    distinct_templates = templates.select("license", "text").dropna().distinct()
    n_templates = distinct_templates.count()
    terms = _explode_terms(
        distinct_templates.withColumn("template", xxhash64("license", "text"))
    )
    term_counts = terms.groupBy("template", "license", "term").count()
    idf = term_counts.groupBy("term").agg(
        (log((1 + n_templates) / (1 + count("*"))) + 1).alias("idf")
    )
    tf_idf = sqrt("count") * col("idf")
    weight = tf_idf / sqrt(F.sum(tf_idf * tf_idf).over(Window.partitionBy("template")))
    return (
        materialize(
            term_counts.join(idf, "term").withColumn("weight", weight).drop("count")
        ),
        n_templates,
    )


def _find_best_matches(
    passages: DataFrame, templates: DataFrame, min_cosine: float
) -> DataFrame:
    """Return the best match for each matched file as the struct ``own``, which sorts better matches first."""
    vectors, n_templates = _vectorize_templates(templates)
    postings = collect_list(struct("template", "license", "weight")).alias("postings")
    index = Measured.of(vectors.groupBy("term", "idf").agg(postings))

    # Out-of-vocabulary terms have the highest IDF, so a passage's fraction of known terms bounds its squared cosine.
    vocabulary = (
        index.table.select("term").toArrow()["term"].combine_chunks()
        if index.is_small
        else None
    )
    passage_keys = [*_FILE_KEY_COLUMNS, "passage_key"]
    terms = _explode_terms(
        passages.withColumn("passage_key", xxhash64("text")), vocabulary, min_cosine**2
    )
    term_counts = terms.groupBy(*passage_keys, "term").count()
    tf_idf = sqrt("count") * coalesce("idf", log(lit(1.0 + n_templates)) + 1)
    weight = tf_idf / sqrt(
        F.sum(tf_idf * tf_idf).over(Window.partitionBy(*passage_keys))
    )
    joined = (
        index.join_to(term_counts, ["term"], "left")
        .withColumn("unit", weight)
        .select("*", inline("postings"))
    )
    cosine = F.round(F.sum(col("unit") * col("weight")), 9).alias("cosine")
    matches = (
        joined.groupBy(*passage_keys, "template", "license")
        .agg(cosine)
        .where(col("cosine") >= min_cosine)
    )

    is_all_rights_reserved = (col("license") == ALL_RIGHTS_RESERVED).alias(
        "is_reservation"
    )
    sort_key = struct(
        is_all_rights_reserved, (-col("cosine")).alias("negated_cosine"), "license"
    )
    return matches.groupBy(*_FILE_KEY_COLUMNS).agg(F.min(sort_key).alias("own"))


def _find_nearest_license_files(scanned: DataFrame) -> DataFrame:
    """Return the nearest license file in or above each ``directory`` as ``above``. Joins ancestors once per directory."""
    best_file = F.min(
        struct(isnull("own").alias("is_unrecognized"), "own", "path")
    ).alias("above")
    license_files = (
        scanned.where("is_license_file")
        .groupBy(col("directory").alias("ancestor"))
        .agg(best_file)
    )
    directories = scanned.select("directory").dropna().distinct()
    depths = directories.withColumn(
        "depth", explode(sequence(lit(0), size(split("directory", "/"))))
    )
    ancestors = depths.withColumn(
        "ancestor", expr("substring_index(directory, '/', depth)")
    )
    candidates = Measured.of(license_files).join_to(ancestors, ["ancestor"], "inner")
    return candidates.groupBy("directory").agg(max_by("above", "depth").alias("above"))
