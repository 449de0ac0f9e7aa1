"""Clustering of candidate sets into connected components by verified Jaccard similarity.

Small buckets produce a few pairs per member. Oversized buckets are neither expanded into all pairs nor truncated.
Their members (flagged ``is_crowded``) go through an exact prefix-filter join (Xiao et al., 2008) that finds every edge
that could merge two components. Each set is first compared only with hubs, the most central sets, which merges large
groups of near-duplicates in linear time. After that, sets are paired only if they are in different components and
their sizes still allow a match.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    explode_outer,
    floor,
    greatest,
    inline,
    lead,
    least,
    lit,
    log,
    max_by,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from quillprint.llm.components import ConnectedComponents
from quillprint.operators.joins import Measured, TermLookup, broadcast_if_small
from quillprint.operators.partitioning import estimate_task_count
from quillprint.sources.workspace import (
    materialize,
    materialize_with_metrics,
    materialize_as_parquet,
)

ROWS_PER_SALT = 512

_SETS_PER_TASK = 10_000

# Shingles that occur in fewer sets than this produce few pairs even without a hub.
_LEAST_SETS_FOR_A_HUB = 8


def cluster_by_similarity(
    pairs: DataFrame,
    contents: DataFrame,
    shingle_fn: Callable[[Column], Column],
    percent: int,
) -> ConnectedComponents:
    """Return the connected components of nodes whose Jaccard similarity is at least ``percent``.

    Considers the candidate ``pairs`` (``a``, ``b``) and any two nodes flagged ``is_crowded``. ``contents`` has one row
    per node involved, with ``node``, ``is_crowded`` and ``content``. ``shingle_fn`` converts ``content`` to an array,
    in which duplicates count once.
    """
    n_tasks = estimate_task_count(contents, _SETS_PER_TASK)

    def verify_pairs(candidates: DataFrame) -> DataFrame:
        joined = _join_contents(candidates, contents, n_tasks)
        sets = joined.select(
            "a",
            "b",
            *(shingle_fn(col(f"content_{side}")).alias(f"set_{side}") for side in "ab"),
        )
        sets = sets.withColumn(
            "n_united", F.size(array_union("set_a", "set_b")).cast("long")
        )
        # The sizes give an upper bound on the overlap, so most non-matching pairs skip the intersection.
        overlaps = (
            F.size("set_a") + F.size("set_b") - col("n_united"),
            F.size(array_intersect("set_a", "set_b")),
        )
        may_match, is_match = (
            overlap.cast("long") * 100 >= col("n_united") * percent
            for overlap in overlaps
        )
        # Avoid a filter here: predicate pushdown would move it into the join and compute each set twice.
        return sets.select(
            inline(when(may_match & is_match, array(struct("a", "b"))))
        ).coalesce(n_tasks)

    crowded_sets = contents.where("is_crowded").select(
        "node", array_distinct(shingle_fn(col("content"))).alias("set")
    )
    crowded_sets, [n_crowded] = materialize_with_metrics(crowded_sets, count("*"))
    if n_crowded == 0:
        return ConnectedComponents.of(
            verify_pairs(materialize(_canonicalize_pairs(pairs).coalesce(n_tasks)))
        )
    postings = materialize_as_parquet(
        _build_prefix_postings(crowded_sets, percent, n_tasks).coalesce(n_tasks)
    )
    initial_pairs = _canonicalize_pairs(
        pairs.unionByName(_generate_hub_pairs(postings, percent, n_tasks))
    )
    initial_pairs = materialize(initial_pairs.coalesce(n_tasks))
    components = ConnectedComponents.of(verify_pairs(initial_pairs))
    remaining_pairs = _canonicalize_pairs(
        _generate_cross_component_pairs(components.label(postings), percent, n_tasks)
    )
    remaining_pairs = remaining_pairs.join(initial_pairs, ["a", "b"], "anti").coalesce(
        n_tasks
    )
    remaining_pairs, [n_remaining] = materialize_with_metrics(
        remaining_pairs, count("*")
    )
    return (
        components.merged(verify_pairs(remaining_pairs)) if n_remaining else components
    )


def _join_contents(pairs: DataFrame, contents: DataFrame, n_tasks: int) -> DataFrame:
    """Add ``content_a`` and ``content_b``. A hub can appear in any fraction of pairs, so joins are salted for skew."""
    degrees = (
        pairs.select(explode(array("a", "b")).alias("node")).groupBy("node").count()
    )
    hot_keys = broadcast_if_small(
        degrees.where(col("count") > ROWS_PER_SALT).coalesce(n_tasks)
    )
    replicated = contents.join(hot_keys, "node", "left").select(
        "node", "content", _explode_salts("count").alias("salt")
    )
    for side in "ab":
        with_degrees = pairs.withColumn("node", col(side)).join(
            hot_keys, "node", "left"
        )
        joined = with_degrees.withColumn("salt", _assign_salt("count", "a", "b")).join(
            replicated, ["node", "salt"]
        )
        pairs = joined.drop("node", "salt", "count").withColumnRenamed(
            "content", f"content_{side}"
        )
    return pairs


def _n_salts(count_column: str) -> Column:
    return coalesce(ceil(col(count_column) / ROWS_PER_SALT), lit(1))


def _assign_salt(count_column: str, *key_columns: str) -> Column:
    return pmod(xxhash64(*key_columns), _n_salts(count_column))


def _explode_salts(count_column: str) -> Column:
    return explode(sequence(lit(0), _n_salts(count_column) - 1))


def _meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, percent: int
) -> Column:
    return (
        overlap.cast("long") * (100 + percent)
        >= (size.cast("long") + other_size) * percent
    )


def _passes_positional_filter(left: Column, right: Column, percent: int) -> Column:
    """Check the threshold against an overlap bound: the shorter suffix starting at the sets' first common shingle."""
    return _meets_jaccard_threshold(
        least(left["n_left"], right["n_left"]), left["size"], right["size"], percent
    )


def _canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    return (
        pairs.where("a != b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def _build_prefix_postings(sets: DataFrame, percent: int, n_tasks: int) -> DataFrame:
    """Index enough of each set's rarest shingles that any match must share one, omitting those unique to one set."""
    terms = explode_outer("set").alias("term")
    frequencies = (
        sets.select(terms).groupBy("term").count().where("count > 1").coalesce(n_tasks)
    )
    set_terms = (
        sets.repartition(n_tasks, "node")
        .withColumn("size", F.size("set"))
        .select("node", "size", terms)
    )
    shared_terms = TermLookup.of(frequencies, "count").join(set_terms)
    by_frequency_desc = Window.partitionBy("node").orderBy(desc("count"), "term")
    suffix_size = row_number().over(by_frequency_desc)
    previous_term = lead("term").over(by_frequency_desc)
    ranked = shared_terms.select(
        "term",
        "count",
        "node",
        "size",
        suffix_size.alias("n_left"),
        previous_term.alias("previous"),
    )
    return ranked.where(
        col("n_left").cast("long") * 100 >= col("size").cast("long") * percent
    )


def _generate_hub_pairs(postings: DataFrame, percent: int, n_tasks: int) -> DataFrame:
    """Pair each posting with two hubs: one for its whole posting list and one for its log-scale suffix size bin.

    A hub is the set with the fewest shingles rarer than the posting's term. The per-bin hub helps when the list-wide
    hub is unrepresentative, such as a long text that merely contains the others.
    """
    posting = struct(
        (col("size") - col("n_left")).alias("n_rarer"), "size", "n_left", "node"
    )
    size_bins = explode(array(lit(-1), floor(log(1.25, "n_left"))))
    binned = postings.where(col("count") >= _LEAST_SETS_FOR_A_HUB).withColumn(
        "magnitude", size_bins
    )
    hubs = Measured.of(
        binned.groupBy("term", "magnitude")
        .agg(F.min(posting).alias("hub"))
        .coalesce(n_tasks)
    )
    joined = hubs.join_to(binned, ["term", "magnitude"], "inner").where(
        _passes_positional_filter(posting, col("hub"), percent)
    )
    return joined.selectExpr("node AS a", "hub.node AS b")


def _generate_cross_component_pairs(
    postings: DataFrame, percent: int, n_tasks: int
) -> DataFrame:
    """Generate candidate pairs that span two components.

    Only postings outside their posting list's largest component probe the list, avoiding a self-join of that component.
    """
    component_stats = postings.groupBy("term", "component").agg(
        count("*").alias("n"), F.min("size").alias("size")
    )
    term_stats = component_stats.groupBy("term").agg(
        max_by("component", "n").alias("largest"),
        F.min("size").alias("least_size"),
        count("*").alias("n_components"),
        F.sum("n").alias("length"),
    )
    multi_component = Measured.of(
        term_stats.where("n_components > 1").coalesce(n_tasks)
    ).join_to(postings, ["term"], "inner")
    eligible = multi_component.where(
        _meets_jaccard_threshold(col("n_left"), col("size"), col("least_size"), percent)
    )
    posting = struct("node", "size", "n_left", "previous", "component").alias("own")
    candidates = materialize(eligible.select("term", "largest", "length", posting))
    probes = candidates.where("own.component != largest").withColumn(
        "salt", _explode_salts("length")
    )
    targets = candidates.withColumn(
        "salt", _assign_salt("length", "own.node")
    ).selectExpr("term", "salt", "own AS other")
    joined = probes.join(targets, ["term", "salt"])
    joined = joined.where(
        "other.component = largest OR other.component > own.component"
    )
    # Skip sets that share the previous shingle, since they were already paired in that shingle's posting list.
    new_pairs = joined.where("coalesce(own.previous != other.previous, true)")
    candidate_pairs = new_pairs.where(
        _passes_positional_filter(col("own"), col("other"), percent)
    )
    return candidate_pairs.selectExpr("own.node AS a", "other.node AS b")
