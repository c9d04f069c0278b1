"""Cluster similar sets from hash buckets without an all-pairs comparison within each bucket.

A few candidate pairs per set are verified first, which merges most buckets into one component
regardless of size. Sets in buckets that still span several components go through prefix filtering
(Xiao, Wang, Lin and Yu, 2008), which finds all remaining links. Uses only built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.functions.sql import named_columns
from loanscope.llm.components import connected_components, with_component
from loanscope.llm.frames import broadcast_if_small, aggregate_by_key
from loanscope.llm.scratch import ScratchDir

# Approximate block size for spreading the join on a frequent shingle's postings across tasks.
BLOCK_POSTINGS = 512

# Factor by which the number of probed candidates grows each round.
PROBE_GROWTH = 64

# The low bits of a passage's ``name`` hold its length. Exceeding this cap only adds postings.
_LENGTH_MASK = 4095


class ShingleSets(NamedTuple):
    """A DataFrame of ``node`` and ``content``, plus functions that derive shingles from content.

    The content is shuffled instead of its shingles, as it may be far smaller. When shingling a pair
    together is cheaper, ``shingled_pairs`` turns ``in_a`` and ``in_b`` into known common shingles,
    ``of_both``, and each side's remainder, ``of_a`` and ``of_b``. It may drop pairs that cannot
    match, and flags guaranteed matches with ``is_sure``.
    """

    contents: DataFrame
    shingles_of: Callable[[str], str] = lambda content: content
    shingled_pairs: Callable[[DataFrame], DataFrame] | None = None


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct()


def _verify_pairs(
    pairs: DataFrame, shingle_sets: ShingleSets, threshold_pct: int
) -> DataFrame:
    """Add ``is_link``: whether the Jaccard similarity of ``a`` and ``b`` meets ``threshold_pct``.

    The union size gives lower and upper bounds on the overlap, so most pairs never need their
    individual set sizes. Materialize the result before filtering it, or Spark duplicates the
    shingling expressions in the filter.
    """
    for side in "ab":
        contents = shingle_sets.contents.selectExpr(
            f"node AS {side}", f"content AS in_{side}"
        )
        pairs = pairs.join(contents, side)
    if shingle_sets.shingled_pairs:
        # Guaranteed matches become empty sets, which pass the threshold. Spark skips shingling them
        # only as long as ``is_sure`` is referenced in a single place.
        unverified_cols = named_columns(
            unsure="IF(is_sure, NULL, struct(of_both, of_a, of_b))"
        )
        part_exprs = {
            part: f"nvl(unsure.{part}, array())" for part in ("of_both", "of_a", "of_b")
        }
        shingled = shingle_sets.shingled_pairs(pairs).select("a", "b", *unverified_cols)
        shingled = shingled.select("a", "b", *named_columns(**part_exprs))
    else:
        shingle_cols = named_columns(
            of_a=shingle_sets.shingles_of("in_a"), of_b=shingle_sets.shingles_of("in_b")
        )
        shingled = pairs.select(
            "a", "b", *shingle_cols, *named_columns(of_both="array()")
        )
    size_a, size_b = (f"size(array_union(of_both, of_{side}))" for side in "ab")
    lower_bound_check, upper_bound_check, exact_check = (
        f"100L * ({overlap}) >= {threshold_pct}L * in_either"
        for overlap in (
            "in_either - size(of_a) - size(of_b)",
            "2 * size(of_both) + size(of_a) + size(of_b) - in_either",
            f"{size_a} + {size_b} - in_either",
        )
    )
    return shingled.selectExpr(
        "*", "size(array_distinct(concat(of_both, of_a, of_b))) AS in_either"
    ).selectExpr(
        "a",
        "b",
        f"{lower_bound_check} OR ({upper_bound_check} AND {exact_check}) AS is_link",
    )


def _select_links(verified_pairs: DataFrame) -> DataFrame:
    return verified_pairs.filter("is_link").select("a", "b")


def _find_unresolved_nodes(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the nodes that share a bucket with a node from a different component.

    Each row has the node's own ``component`` and the largest such ``bucket``.
    """
    labelled = with_component(members, components)
    bucket_stats = aggregate_by_key(
        labelled, "bucket", mixed="min(component) != max(component)", size="count(*)"
    )
    return (
        labelled.join(bucket_stats.filter("mixed").hint("shuffle_hash"), "bucket")
        .groupBy("node", "component")
        .agg(*named_columns(bucket="max_by(bucket, size)"))
    )


def _collapse_shared_shingles(shingled: DataFrame) -> DataFrame:
    """Collapse cross-component shingles that occur in exactly the same sets into one ``shingle``.

    Such shingles come from a shared passage. Each row has their count as ``length``, and a ``name``
    whose high bits hold the number of sets containing them, so that it sorts rarest first.
    """
    # Hash the ids, since Spark would fall back to a sort-based aggregation for binary values.
    hashed = shingled.withColumns(
        {name: F.xxhash64(name) for name in ("node", "component")}
    )
    spans_components = "min(component) != max(component)"
    frequency_key = (
        f"shiftleft(least(holders, 32767), 48) | ((digest >>> 16) & ~{_LENGTH_MASK})"
    )
    return (
        hashed.selectExpr("node", "component", "explode(shingles) AS shingle")
        .groupBy("shingle")
        .agg(
            *named_columns(
                holders="count(*)", digest="bit_xor(node)", is_shared=spans_components
            )
        )
        .filter("is_shared")
        .groupBy("holders", "digest")
        .agg(*named_columns(shingle="min(shingle)", length="count(*)"))
        .selectExpr(
            "shingle",
            "length",
            f"{frequency_key} | least(length, {_LENGTH_MASK}) AS name",
        )
    )


def _build_prefix_postings(
    shingled: DataFrame, threshold_pct: int, scratch: ScratchDir
) -> DataFrame:
    """Build an inverted index of each set's prefix shingles, along with the set's ``size``.

    The prefix holds every shingle that could be the rarest one shared with a matching set. In
    rarest-first order, the overlap is at most the number of shingles from that one onward, which
    bounds the other set's size by ``reach``. Shingles confined to one component cannot link
    components and are skipped. A passage's shingles are sorted and indexed once, by its ``name``.
    """
    passages = broadcast_if_small(scratch.store(_collapse_shared_shingles(shingled)))
    sized = shingled.withColumn("size", F.size("shingles"))
    prefix_length = (
        f"int(greatest(n_shared - ({threshold_pct}L * size - 1) div 100, 0))"
    )
    expand_fn = f"name -> array_repeat(name, int(name & {_LENGTH_MASK}))"
    rarest_passages = f"slice(sort_array(names), 1, {prefix_length})"
    prefix = (
        f"slice(flatten(transform({rarest_passages}, {expand_fn})), 1, {prefix_length})"
    )
    set_aggs = named_columns(
        size="first(size)", n_shared="sum(length)", names="collect_list(name)"
    )
    max_match_size = (
        f"{100 + threshold_pct}L * (n_shared - place) div {threshold_pct} - size"
    )
    return (
        sized.selectExpr("node", "size", "explode(shingles) AS shingle")
        .join(passages, "shingle")
        .groupBy("node")
        .agg(*set_aggs)
        .selectExpr("node", "size", "n_shared", f"{prefix} AS prefix")
        .selectExpr("*", "posexplode_outer(prefix) AS (place, shingle)")
        .filter("place = 0 OR shingle != get(prefix, place - 1)")
        .selectExpr("shingle", "node", "size", f"{max_match_size} AS reach")
    )


def _prune_postings(postings: DataFrame) -> DataFrame:
    """Drop postings that cannot match, and flag each shingle's likeliest match with ``is_hub``.

    The smaller set of a matching pair has ``reach >= size``, and both sets must have a ``size`` and
    ``reach`` of at least the size of the smallest such set.
    """
    hubs = aggregate_by_key(
        postings.filter("reach >= size"),
        "shingle",
        least_size="min(size)",
        hub="max(struct(reach - size, node)).node",
    )
    return (
        postings.join(hubs.hint("shuffle_hash"), "shingle")
        .filter("least(size, reach) >= least_size")
        .selectExpr(*postings.columns, "node = hub AS is_hub")
    )


def _cross_component_postings(postings: DataFrame, components: DataFrame) -> DataFrame:
    """Keep postings of shingles that span components, with the posting list size as ``crowd``.

    ``is_seeker`` is true only for sets outside the shingle's largest component, so members of a
    large component are never joined with each other.
    """
    labelled = with_component(postings, components)
    shingle_stats = aggregate_by_key(
        labelled.groupBy("shingle", "component").agg(
            *named_columns(members="count(*)")
        ),
        "shingle",
        largest="max(struct(members, component))",
        crowd="sum(members)",
    )
    shared_shingles = shingle_stats.filter("crowd > largest.members").hint(
        "shuffle_hash"
    )
    return labelled.join(shared_shingles, "shingle").selectExpr(
        *labelled.columns, "crowd", "component != largest.component AS is_seeker"
    )


def _probing_pairs(contested: DataFrame, probes: int) -> DataFrame:
    """Pair each ``is_seeker`` posting with its shingle's hub and about ``probes`` other sets."""
    num_blocks_expr = f"least(crowd, {probes}) div {BLOCK_POSTINGS} + 1 AS blocks"
    blocked = contested.selectExpr("*", num_blocks_expr)
    sample_rank = f"pmod(hash(node), {2**30}) / {2**30} * crowd"
    sampled_postings = blocked.filter(f"is_hub OR {sample_rank} < {probes}")
    query_postings = blocked.filter("is_seeker").selectExpr(
        "shingle",
        "explode(sequence(0L, blocks - 1)) AS block",
        "struct(node, component, size, reach) AS seeker",
    )
    return (
        sampled_postings.selectExpr("*", "pmod(xxhash64(node), blocks) AS block")
        .join(query_postings, ["shingle", "block"])
        .filter(
            "component != seeker.component AND size <= seeker.reach AND seeker.size <= reach"
        )
        .selectExpr("node AS a", "seeker.node AS b")
    )


def _merge_remaining_components(
    postings: DataFrame,
    components: DataFrame,
    shingle_sets: ShingleSets,
    threshold_pct: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Merge components by probing hubs, then growing samples of each posting list until exhausted.

    One link is enough to join a component, so a set stops probing it after the first match. No pair
    is verified twice, and fully probed posting lists are excluded from later rounds.
    """
    probes, verified_rounds = 0, []
    while True:
        contested = scratch.store(_cross_component_postings(postings, components))
        max_postings = contested.selectExpr("max(crowd)").first()[0]
        if max_postings is None:
            return components
        pairs = _deduplicate_pairs(_probing_pairs(contested, probes))
        for verified_pairs in verified_rounds:
            pairs = pairs.join(verified_pairs, ["a", "b"], "left_anti")
        verified_rounds.append(
            scratch.store(_verify_pairs(pairs, shingle_sets, threshold_pct))
        )
        links = _select_links(verified_rounds[-1])
        if not links.isEmpty():
            components = connected_components(links.union(components), scratch)
        if probes >= max_postings:
            return components
        postings = contested.filter(f"crowd > {probes}").select(*postings.columns)
        probes = PROBE_GROWTH * max(1, probes)


def find_similar_components(
    candidate_pairs: DataFrame,
    members: DataFrame,
    shingle_sets: ShingleSets,
    threshold_pct: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Return the connected components that verifying every pair in every bucket would produce.

    ``members`` has columns ``bucket`` and ``node``. ``candidate_pairs``, with columns ``a`` and
    ``b``, are verified first.
    """
    verified_pairs = scratch.store(
        _verify_pairs(_deduplicate_pairs(candidate_pairs), shingle_sets, threshold_pct)
    )
    components = connected_components(_select_links(verified_pairs), scratch)
    unresolved_nodes = scratch.store(_find_unresolved_nodes(members, components))
    if unresolved_nodes.isEmpty():
        return components
    unresolved_sets = scratch.store(
        shingle_sets.contents.join(broadcast_if_small(unresolved_nodes), "node")
    )
    # Co-locate similar sets so that partial aggregation reduces shingle rows before the shuffle.
    sorted_sets = unresolved_sets.orderBy("bucket", "node")
    shingle_cols = named_columns(
        shingles=f"array_distinct({shingle_sets.shingles_of('content')})"
    )
    shingled = scratch.store(sorted_sets.select("node", "component", *shingle_cols))
    postings = scratch.store(
        _prune_postings(
            scratch.store(_build_prefix_postings(shingled, threshold_pct, scratch))
        )
    )
    indexed_sets = unresolved_sets.select("node", "content").join(
        postings.select("node").distinct(), "node"
    )
    contents = scratch.store(indexed_sets)
    return _merge_remaining_components(
        postings,
        components,
        shingle_sets._replace(contents=contents),
        threshold_pct,
        scratch,
    )
