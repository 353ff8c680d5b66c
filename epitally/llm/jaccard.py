"""An exact Jaccard self-join on word shingles, using partition-based (pigeonhole) filtering.

Two similar sets differ in at most ``h`` shingles. Both are partitioned into the same segments. A
set probes a segment once to find sets with an identical subset there, or twice to also find those
one deletion away. Any ``h + 1`` probes are guaranteed to find every match, so each set picks those
with the shortest posting lists. See Deng, Li, Wen and Feng, "An Efficient Partition Based Method
for Exact Set Similarity Joins" (2015).

1. Most texts can allocate all their probes to segments that no other text has, at no cost. A single
   packed shuffle identifies and prunes these texts.
2. The rest probe their first few segments and are verified against the leaders of those posting
   lists, which connects a group of near-duplicates with one or two comparisons per member.
3. Step 1 is repeated with each of those groups treated as one text.
4. The remaining sets are fully indexed, with one-deletion neighbourhoods, and each set allocates
   its probes by cost. The index stores blocks of related sets, and a task verifies a block against
   the blocks that its probes find, unless both belong to the same group.

The components are therefore exact, and the pairs within a cluster are never materialised as rows.
The cost stays quadratic, in blocks of hundreds, for a cluster of texts that all fall just below the
threshold and must be rejected by verification.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    greatest,
    min_by,
    mode,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from epitally.llm.frames import (
    MaterialiseFn,
    text_digest,
    join_lookup,
    scratch_tables,
    checkpoint_and_coalesce,
    text_udf,
)
from epitally.llm.parcels import estimate_bucket_count, shuffle_and_reduce
from epitally.llm.segments import SEGMENT_SCHEMA, Similarity, count_shared_segments
from epitally.operators.components import with_component
from epitally.operators.joins import null_safe_join
from epitally.session import shuffle_width

_SHUFFLE_EXPANSION_FACTOR = 1.9
# A text's weight is its size in bytes, floored at this minimum to also bound the texts per block.
_MIN_WEIGHT = 768
_BLOCK_WEIGHT = 384 << 10
_TILE_WEIGHT = 2 << 20
# Blocks and tiles shrink by at most this factor; a cluster's shuffle volume grows by the same one.
_MAX_SHRINKAGE = 4
_LARGE_POSTING_LIST_SIZE = 64
# Leaders are re-elected only if at least this fraction of the last round's comparisons matched.
_WORTHWHILE_SHARE = 0.25
_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"
_BLOCK_PAIR_COLUMNS = ("block", "weight", "other_block", "other_weight")
_LINK_SCHEMA = "set_id bigint, other_id bigint"


def link_near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest id in the row's connected component.

    Two texts are linked if the Jaccard similarity of their shingle sets is at least ``threshold``.
    Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer words than a
    shingle counts as one shingle, and a null or blank text is never linked.

    Each row is matched on its own text, even if its id is duplicated. A row with a null id is
    linked like any other; its ``component_id`` is null if no row in its component has an id.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError("A shingle needs a word, and the threshold must lie in (0, 1]")
    similarity = Similarity(shingle_words, Fraction(threshold).limit_denominator(10**6))
    doc_id, text = col(id_col), col(text_col)
    texts = docs.select(
        doc_id.alias("id"), xxhash64(text).alias("key"), text.alias("text")
    )
    with scratch_tables(docs.sparkSession) as materialise:
        sets = materialise(_find_candidate_sets(texts, similarity))
        labelled = _label_components(sets, similarity, materialise)
        min_ids = labelled.groupBy("component").agg(F.min("id").alias("lowest"))
        near_match_ids = null_safe_join(labelled, min_ids, ["component"]).select(
            "digest", "lowest"
        )
        exact_match_ids = texts.filter(
            col("text").rlike(_NON_WHITESPACE_PATTERN)
        ).select(text_digest(col("text")), "id")
        by_digest = near_match_ids.union(exact_match_ids).groupBy("digest")
        lookup = by_digest.agg(
            F.min("lowest").alias("component_id"), count("*").alias("rows")
        )
        lookup = checkpoint_and_coalesce(lookup.filter("rows > 1").drop("rows"))
    with_sizes = docs.withColumn(
        "n_shingles", text_udf(similarity.set_sizes, "bigint")(text)
    )
    linked = join_lookup(with_sizes, text_digest(text), lookup)
    return linked.withColumn("component_id", coalesce("component_id", doc_id))


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    **similarity: float,
) -> DataFrame:
    """Keep the row with the smallest id in each component, deduplicating it if it is repeated."""
    rows = docs.select(struct("*").alias("row"), id_col, text_col)
    linked = link_near_duplicates(rows, id_col=id_col, text_col=text_col, **similarity)
    canonical = linked.filter(col("component_id").eqNullSafe(col(id_col))).select(
        "row.*"
    )
    if (
        docs.select(col(id_col).alias("id"))
        .groupBy("id")
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        return canonical
    return canonical.dropDuplicates([id_col, text_col])


def _find_candidate_groups(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the ``key`` of each group sharing too many segments with other groups to be pruned.

    ``excess`` is the number over the limit, and is highest for texts with the least unique content.
    """
    shared_counts = shuffle_and_reduce(
        texts.select("key", "text"),
        similarity.scatter_segments,
        count_shared_segments,
        estimate_bucket_count(texts, _SHUFFLE_EXPANSION_FACTOR),
        SEGMENT_SCHEMA,
        "key bigint, band tinyint, spare int, shared bigint",
    )
    by_band = shared_counts.groupBy("key", "band").agg(
        expr("sum(shared) - min(spare) AS excess")
    )
    by_key = by_band.filter("excess > 0").groupBy("key")
    return checkpoint_and_coalesce(by_key.agg(F.min("excess").alias("excess")))


def _find_candidate_sets(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the distinct texts that may have a match other than their exact duplicates."""
    candidates = texts.join(_find_candidate_groups(texts, similarity), "key")
    distinct = candidates.groupBy("text", "excess").agg(F.min("id").alias("id"))
    return distinct.withColumns(
        {
            "digest": text_digest(col("text")),
            "set_id": monotonically_increasing_id(),
            "weight": expr(f"bigint(greatest(octet_length(text), {_MIN_WEIGHT}))"),
        }
    )


def _label_components(
    sets: DataFrame, similarity: Similarity, materialise: MaterialiseFn
) -> DataFrame:
    def assign_components(links: DataFrame) -> DataFrame:
        return checkpoint_and_coalesce(
            with_component(sets.drop("text"), "set_id", links, "component")
        )

    prefix_postings = materialise(
        sets.select("set_id", "excess", "weight", "text").mapInArrow(
            similarity.opening_postings,
            "set_id bigint, excess bigint, weight bigint, band bigint, subset bigint",
        )
    )
    leaders = _elect_leaders(prefix_postings)
    labelled = assign_components(
        _leader_links(sets, prefix_postings, leaders, similarity)
    )

    keys = labelled.selectExpr("set_id", "component AS key", "weight")
    keyed_texts = materialise(sets.select("set_id", "text").join(keys, "set_id"))
    if (candidate_groups := _find_candidate_groups(keyed_texts, similarity)).isEmpty():
        return labelled
    members = checkpoint_and_coalesce(keys.join(candidate_groups, "key", "semi"))
    block_weight = _choose_block_weight(members)
    blocks = _assign_blocks(members, leaders, block_weight)
    texts = materialise(sets.select("set_id", "text").join(blocks, "set_id"))
    block_links = _verified(
        _assign_tiles(
            _find_candidate_block_pairs(texts, similarity, materialise), block_weight
        ),
        texts,
        similarity,
    )
    return (
        labelled
        if block_links.isEmpty()
        else assign_components(block_links.union(keys.drop("weight")))
    )


def _elect_leaders(postings: DataFrame) -> DataFrame:
    """Return the top-ranked (``central``) and most frequent (``usual``) leader per set and band.

    The leader of a shared posting list is its set with the highest ``excess``, that is, the one
    with the least unique content.
    """
    leader = F.max(struct("excess", "set_id", "weight")).alias("leader")
    shared_lists = (
        postings.groupBy("subset").agg(leader, count("*").alias("n")).filter("n > 1")
    )
    leader_aggs = (
        F.max("leader").alias("central"),
        mode("leader", True).alias("usual"),
    )
    with_leaders = null_safe_join(postings, shared_lists, ["subset"])
    return checkpoint_and_coalesce(
        with_leaders.groupBy("set_id", "weight", "band").agg(*leader_aggs)
    )


def _leader_links(
    sets: DataFrame, postings: DataFrame, leaders: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return verified links between sets and their leaders.

    Posting lists with many unmatched sets elect new leaders as long as that yields enough links.
    """
    singleton_blocks = sets.withColumn("block", col("set_id"))
    links = None
    while True:
        exploded = leaders.selectExpr(
            "*", "explode(array_distinct(array(central, usual))) AS leader"
        )
        pairs = exploded.select(
            "set_id", "weight", "leader.set_id", "leader.weight"
        ).toDF(*_BLOCK_PAIR_COLUMNS)
        tiles = _assign_tiles(pairs.filter("block != other_block"), _BLOCK_WEIGHT)
        new_links = _verified(tiles, singleton_blocks, similarity)
        links = new_links if links is None else links.union(new_links)
        if new_links.count() < max(
            _LARGE_POSTING_LIST_SIZE, _WORTHWHILE_SHARE * tiles.count()
        ):
            return links
        matched_ids = new_links.selectExpr(
            "explode(array(set_id, other_id)) AS set_id"
        ).distinct()
        unmatched = postings.join(matched_ids, "set_id", "anti")
        large_lists = (
            unmatched.groupBy("subset")
            .count()
            .filter(f"count > {_LARGE_POSTING_LIST_SIZE}")
        )
        postings = checkpoint_and_coalesce(
            null_safe_join(unmatched, large_lists, ["subset"]).drop("count")
        )
        if postings.isEmpty():
            return links
        leaders = _elect_leaders(postings)


def _choose_block_weight(members: DataFrame) -> int:
    """Return the target block weight, reduced only if there would be fewer blocks than tasks.

    Full-size blocks minimise shuffle volume, but with too few of them the comparisons within a
    cluster, which are most of the work, would be skewed onto a few tasks.
    """
    weight_per_task = members.agg(F.sum("weight")).first()[0] // shuffle_width(
        members.sparkSession
    )
    return min(max(weight_per_task, _BLOCK_WEIGHT // _MAX_SHRINKAGE), _BLOCK_WEIGHT)


def _assign_blocks(
    members: DataFrame, leaders: DataFrame, block_weight: int
) -> DataFrame:
    """Assign each set to a ``block`` of bounded ``weight``.

    A large component gets dedicated blocks, with its key stored in ``side``. The other sets are
    grouped into blocks by leader.
    """
    totals = members.groupBy("key").agg(F.sum("weight").alias("total"))
    large_components = totals.filter(f"total > {block_weight // 2}").selectExpr(
        "key", "key AS side"
    )
    set_leaders = leaders.groupBy("set_id").agg(
        min_by("usual.set_id", "band").alias("leader")
    )
    blocking_key = expr(
        "struct(side, coalesce(side, leader, set_id) AS head) AS family"
    )
    keyed_sets = null_safe_join(members, large_components, ["key"], "left").join(
        set_leaders, "set_id", "left"
    )
    keyed_sets = checkpoint_and_coalesce(
        keyed_sets.select("set_id", "weight", blocking_key)
    )
    num_blocks = ceil(F.sum("weight") / block_weight)
    weight = greatest(ceil(F.sum("weight") / num_blocks), F.max("weight"))
    layouts = keyed_sets.groupBy("family").agg(
        num_blocks.alias("parts"), weight.alias("weight")
    )
    block = expr("xxhash64(family, pmod(xxhash64(set_id), parts)) AS block")
    with_layout = null_safe_join(keyed_sets.drop("weight"), layouts, ["family"])
    return with_layout.select("set_id", block, "weight", "family.side")


def _find_candidate_block_pairs(
    texts: DataFrame, similarity: Similarity, materialise: MaterialiseFn
) -> DataFrame:
    """Return block pairs covering all remaining links. The lower-weight block is the probe side."""
    columns = ("set_id", "block", "weight", "side", "band", "spare", "subset")
    postings = texts.mapInArrow(
        similarity.postings, ", ".join(f"{c} bigint" for c in columns)
    )
    list_lengths = materialise(
        postings.groupBy("subset").agg(count("*").alias("length"))
    )
    deletions = texts.mapInArrow(
        similarity.neighbourhoods, "subset bigint, near bigint"
    )
    indexed = deletions.join(
        list_lengths.selectExpr("subset AS near"), "near", "semi"
    ).distinct()
    neighbours = materialise(
        indexed.selectExpr("stack(2, subset, near, near, subset) AS (subset, near)")
    )

    probes = materialise(
        _allocate_probes(
            postings, materialise(_compute_probe_costs(list_lengths, neighbours))
        ).distinct()
    )
    exact_probes = probes.filter("distance = 0").withColumn("near", col("subset"))
    all_probes = exact_probes.unionByName(
        probes.filter("distance = 1").join(neighbours, "subset")
    )
    index = postings.select("subset", "block", "weight", "side").distinct()
    candidates = all_probes.join(
        index.toDF("near", "other_block", "other_weight", "other_side"), "near"
    )
    is_probe_side = (
        "weight < other_weight OR weight = other_weight AND block <= other_block"
    )
    return (
        candidates.filter(is_probe_side)
        .filter("nvl(side != other_side, true)")
        .select(*_BLOCK_PAIR_COLUMNS)
        .distinct()
    )


def _compute_probe_costs(list_lengths: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Count the other sets found by each subset's first and second probe, if there are any."""
    exact_costs = list_lengths.filter("length > 1").selectExpr(
        "subset", "length - 1 AS first", "0L AS second"
    )
    neighbour_costs = neighbours.join(list_lengths.toDF("near", "second"), "near")
    costs = exact_costs.union(
        neighbour_costs.selectExpr("subset", "0L AS first", "second")
    )
    return costs.groupBy("subset").agg(
        *[F.sum(name).alias(name) for name in ("first", "second")]
    )


def _allocate_probes(postings: DataFrame, costs: DataFrame) -> DataFrame:
    """Select the cheapest probes that each set needs in addition to its zero-cost ones.

    A segment's second probe requires its first, so if the second is cheaper both get the mean cost.
    """
    probe_pair_expr = """array(
        named_struct('cost', least(2 * first, first + second), 'subset', subset, 'distance', 0),
        named_struct('cost', greatest(2 * second, first + second), 'subset', subset, 'distance', 1)
    )"""
    block_cols = ("block", "weight", "side")
    ranked_probes = (
        postings.join(costs, "subset")
        .groupBy("set_id", "band", "spare", *block_cols)
        .agg(expr(f"sort_array(flatten(collect_list({probe_pair_expr}))) AS probes"))
        .withColumn("needed", expr("int(size(probes) - spare)"))
        .filter("needed > 0")
    )
    return ranked_probes.selectExpr(
        *block_cols, "inline(slice(probes, 1, needed))"
    ).drop("cost")


def _assign_tiles(pairs: DataFrame, block_weight: int) -> DataFrame:
    """Assign adjacent block pairs to a ``tile`` of bounded weight and checkpoint the result.

    A large block gets dedicated tiles, so that it is not reshuffled for every small block it is
    paired with.
    """
    tile_weight = _TILE_WEIGHT * block_weight // _BLOCK_WEIGHT
    is_large = f"other_weight > {block_weight // 8}"
    sorted_pairs = pairs.selectExpr(
        "block",
        "other_block",
        f"IF({is_large}, other_block, 0) AS anchor",
        f"length(bin(IF({is_large}, weight, greatest(weight, other_weight)))) AS bits",
    ).orderBy("bits", "anchor", "other_block", "block")
    tile_index = f"monotonically_increasing_id() DIV greatest(shiftright({tile_weight}, bits), 1)"
    tile_expr = f"xxhash64(anchor, bits, {tile_index}) AS tile"
    return checkpoint_and_coalesce(
        sorted_pairs.selectExpr("block", "other_block", tile_expr)
    )


def _verified(tiles: DataFrame, texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Verify the block pairs and return edges spanning their matches.

    Each block is shuffled only once per tile.
    """
    tile_blocks = tiles.selectExpr(
        "tile AS home", "explode(array(block, other_block)) AS block"
    )
    members = tile_blocks.distinct().join(
        texts.select("block", "set_id", "text"), "block"
    )
    cogrouped = tiles.groupBy("tile").cogroup(members.groupBy("home"))
    links = cogrouped.applyInArrow(
        lambda pairs, sets: similarity.verify(pairs, sets), _LINK_SCHEMA
    )
    return checkpoint_and_coalesce(links)
