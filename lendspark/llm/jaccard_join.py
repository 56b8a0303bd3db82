"""Exact Jaccard similarity self-join over word shingles, and near-duplicate removal.

`segment_index` determines which posting lists each text must probe. Lists are never expanded into text pairs. Instead,
each text in a probed list is assigned to one *block* (the `home` column), shared with other members of its lists, and
each probing text is sent to the blocks of its lists' members. Blocks are split into tiles of bounded size, where probes
are verified against members with a matrix product. Each tile returns a spanning forest and link counts, so a cluster
of near-duplicates produces few rows.

Counting the links in such a cluster takes a number of tiles quadratic in its size. When only the groups are needed,
a large block is first verified against its most central text. Texts connected in that pass are marked `is_settled` and
need not be compared with each other, which makes the work linear in the cluster size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.functions.sql import named_columns, struct
from lendspark.llm.components import connected_components
from lendspark.llm.corpus import (
    DIGEST,
    TEXT,
    Blocks,
    join_results,
    join_distinct_texts,
    map_texts,
    anti_join,
)
from lendspark.llm.segment_index import SimilaritySettings, build_probes_and_members
from lendspark.llm.shingles import count_shared_shingles, hash_shingle_sets
from lendspark.operators.joins import lookup_join
from lendspark.runtime import materialize_columnar, spread
from lendspark.session import get_shuffle_partitions, get_max_task_rows

# The index keys texts by this short hash. Colliding texts share candidates but are verified separately.
_NODE = f"xxhash64({TEXT})"
_TEXTS_PER_TILE_SIDE = 512
_TILES_WORTH_SETTLING = 3


def similarity_groups(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    count_links: bool = True,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id), and optionally `n_links`, for every row of `docs` (doc_id, text).

    Words are split on ASCII whitespace, with A to Z lowercased. `component_id` is the smallest id in the connected
    component, and `n_links` counts the other rows linked to this one, including exact duplicates.
    Null texts and texts without words have no links. Rows with duplicate ids are matched on their own texts. Null ids
    link normally, but `component_id` is null only if every id in the component is null. Other columns are ignored.
    """
    groups = _assign_components(docs, similarity, count_links).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )
    return groups if count_links else groups.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Deduplicate `docs`, keeping exactly one row with the smallest id from each of the `similarity_groups`.

    All columns are preserved. Null texts and texts without words belong to no group, so they are all kept.
    """
    linked = _assign_components(docs, similarity, count_links=False).filter(
        "root IS NOT NULL"
    )
    row_counts = materialize_columnar(
        linked.groupBy("root", "doc_id", "digest").count()
    )
    first_per_group = row_counts.groupBy("root").agg(
        *named_columns(row="min(struct(doc_id IS NULL, doc_id, digest, count))")
    )
    canonical = materialize_columnar(
        first_per_group.select("row.doc_id", "row.digest", "row.count")
    )
    join_keys = {"doc_id": "bigint(doc_id)", "digest": DIGEST}
    deduplicated = anti_join(
        docs,
        row_counts.select(*join_keys).subtract(
            canonical.filter("count = 1").select(*join_keys)
        ),
        join_keys,
    )
    # Duplicates of a canonical row share its join keys, so the anti join drops them all. Add one copy back.
    duplicated_canonical = canonical.filter("count > 1")
    if duplicated_canonical.isEmpty():
        return deduplicated
    return deduplicated.union(
        join_results(docs, duplicated_canonical, join_keys, "inner")
        .dropDuplicates(["digest"])
        .select("doc.*")
    )


def _assign_components(
    docs: DataFrame, similarity: SimilaritySettings, count_links: bool
) -> DataFrame:
    """Label every row with its text's `digest` and its component's `root` digest, which is null for unlinked rows."""
    texts = spread(docs.select(*named_columns(doc_id="bigint(doc_id)", text=TEXT)))
    shingle_counts = materialize_columnar(_count_shingles(texts, similarity))
    by_text = shingle_counts.filter("n_shingles > 0").groupBy(
        "digest", "node", "n_shingles"
    )
    text_stats = materialize_columnar(
        by_text.agg(*named_columns(first_id="min(doc_id)", copies="count(*)"))
    )

    keyed_texts = texts.select(*named_columns(node=_NODE, text="binary(text)"))
    roles = materialize_columnar(
        _assign_block_roles(
            *build_probes_and_members(keyed_texts, text_stats, similarity), text_stats
        )
    )
    verified = _verify_blocks(roles, texts, similarity, count_links)

    link_counts = verified.groupBy("digest").agg(*named_columns(n_links="sum(n_links)"))
    linked = text_stats.join(link_counts, "digest", "left").filter(
        "copies > 1 OR n_links > 0"
    )
    roots = connected_components(verified.select("digest", "root")).withColumnRenamed(
        "node", "digest"
    )
    members = materialize_columnar(
        linked.join(roots, "digest", "left").select(
            "digest",
            "first_id",
            *named_columns(
                root="nvl(root, digest)", n_links="copies - 1 + nvl(n_links, 0)"
            ),
        )
    )
    component_ids = members.groupBy("root").agg(
        *named_columns(component_id="min(first_id)")
    )
    groups = materialize_columnar(
        lookup_join(members.drop("first_id"), component_ids, ["root"])
    )
    defaults = named_columns(
        component_id="nvl(component_id, doc_id)", n_links="nvl(n_links, 0)"
    )
    return lookup_join(shingle_counts, groups, ["digest"], "left").select(
        "doc_id", "digest", "n_shingles", "root", *defaults
    )


def _count_shingles(texts: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    def add_shingle_counts(batches: Blocks) -> Blocks:
        for batch in batches:
            _, offsets = hash_shingle_sets(batch["text"], similarity.shingle_words)
            yield batch.drop_columns("text").append_column(
                "n_shingles", pa.array(np.diff(offsets))
            )

    keyed_texts = texts.select(
        "doc_id", *named_columns(digest=DIGEST, node=_NODE, text="binary(text)")
    )
    return map_texts(
        keyed_texts,
        add_shingle_counts,
        "doc_id bigint, digest binary, node bigint, n_shingles bigint",
    )


def _assign_block_roles(
    probes: DataFrame, members: DataFrame, text_stats: DataFrame
) -> DataFrame:
    """Assign each text as a member of its own block and a probe of others. `load` is its fraction of a tile's side.

    A block's id is the first member of a list. Each text joins the block of its list with the most probes per tile of
    members. This co-locates the members of heavily probed lists and stops rarely probed lists forming large blocks.
    """
    probe_counts = materialize_columnar(
        probes.groupBy("list").agg(*named_columns(n_probers="count(*)"))
    )
    members = materialize_columnar(lookup_join(members, probe_counts, ["list"]))
    probes_per_tile = f"max(n_probers) / ceil(count(*) / {_TEXTS_PER_TILE_SIDE})"
    list_stats = materialize_columnar(
        members.groupBy("list").agg(
            *named_columns(first="min(node)", pull=probes_per_tile)
        )
    )
    best_block = named_columns(home="min_by(first, struct(-pull, first))")
    member_blocks = materialize_columnar(
        lookup_join(members, list_stats, ["list"]).groupBy("node").agg(*best_block)
    )
    list_blocks = materialize_columnar(
        lookup_join(members, member_blocks, ["node"]).select("list", "home").distinct()
    )
    probe_blocks = (
        lookup_join(probes, list_blocks, ["list"])
        .groupBy("node", "home")
        .agg(*named_columns(n_probes="count(*)"))
    )
    roles = member_blocks.selectExpr("*", "0L AS n_probes", "TRUE AS is_member").union(
        probe_blocks.selectExpr("*", "FALSE")
    )
    load = f"greatest(least(n_shingles / {get_max_task_rows(text_stats.sparkSession)}, 1), 1 / {_TEXTS_PER_TILE_SIDE})"
    return lookup_join(
        roles,
        text_stats.select("node", "digest", "copies", *named_columns(load=load)),
        ["node"],
    )


def _verify_blocks(
    roles: DataFrame,
    texts: DataFrame,
    similarity: SimilaritySettings,
    count_links: bool,
) -> DataFrame:
    """Find the links in every block: all of them if `count_links`, otherwise enough to form the same components."""
    aggregations = named_columns(
        n_tiles="ceil(sum(load) / 2)", centre="max_by(digest, struct(n_probes, digest))"
    )
    large_blocks = (
        roles.groupBy("home")
        .agg(*aggregations)
        .filter(f"n_tiles > {_TILES_WORTH_SETTLING}")
    )
    if count_links or large_blocks.isEmpty():
        return _verify(
            _assign_tiles(roles.withColumn("is_settled", F.lit(False))),
            texts,
            similarity,
        )

    tile_indices = (
        "IF(digest = centre, sequence(0L, n_tiles - 1), array(pmod(node, n_tiles)))"
    )
    tile = f"explode(transform({tile_indices}, number -> array(home, number)))"
    assignments = (
        lookup_join(roles, large_blocks, ["home"])
        .select("digest", "copies", *named_columns(tile=tile))
        .distinct()
    )
    first_pass_links = _verify(
        assignments.select("*", *named_columns(is_visitor="TRUE", is_member="TRUE")),
        texts,
        similarity,
    )
    with_centre = lookup_join(
        first_pass_links.select("*", *named_columns(home="tile[0]")),
        large_blocks,
        ["home"],
    )
    settled_flags = with_centre.select(
        "home",
        "digest",
        *named_columns(
            is_settled="any(digest = centre) OVER (PARTITION BY tile, root)"
        ),
    )
    flagged_roles = roles.join(
        settled_flags.distinct(), ["home", "digest"], "left"
    ).fillna({"is_settled": False})
    return first_pass_links.union(
        _verify(_assign_tiles(flagged_roles), texts, similarity)
    )


def _assign_tiles(roles: DataFrame) -> DataFrame:
    """Assign a block's probes to grid rows and its members to grid columns, so each pair shares exactly one tile.

    Texts marked `is_settled` get separate rows and columns, after the others, which are not paired with each other.
    """

    def bucket_counts_expr(side_filter: str) -> str:
        conditions = (
            f"{side_filter} AND NOT is_settled",
            f"{side_filter} AND is_settled",
        )
        return struct(
            **dict(
                zip(
                    ("open", "settled"),
                    (
                        f"ceil(sum(IF({condition}, load, 0)))"
                        for condition in conditions
                    ),
                )
            )
        )

    aggregations = named_columns(
        rows=bucket_counts_expr("NOT is_member"),
        columns=bucket_counts_expr("is_member"),
        has_pair="min(digest) < max(digest)",
    )
    grids = roles.groupBy("home").agg(*aggregations).filter("has_pair")
    own_axis = "IF(is_member, columns, rows)"
    other_axis = "IF(is_member, rows, columns)"
    bucketed = lookup_join(roles, grids, ["home"]).select(
        "*",
        *named_columns(
            line=f"IF(is_settled, {own_axis}.open + pmod(node, {own_axis}.settled), pmod(node, {own_axis}.open))",
            n_crossed=f"{other_axis}.open + IF(is_settled, 0, {other_axis}.settled)",
        ),
    )
    replicated = bucketed.filter("n_crossed > 0").select(
        "*", *named_columns(crossed="explode(sequence(0L, n_crossed - 1))")
    )
    tile = named_columns(
        tile="IF(is_member, array(home, crossed, line), array(home, line, crossed))"
    )
    role_flags = named_columns(
        is_visitor="any(NOT is_member)", is_member="any(is_member)"
    )
    return replicated.groupBy("digest", "copies", *tile).agg(*role_flags)


def _verify(
    seats: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Verify the pairs in each tile, returning each linked text with its tile-local component root and link count."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("digest")
        overlaps = count_shared_shingles(
            tile["text"].combine_chunks(), similarity.shingle_words
        )
        sizes = overlaps.diagonal()
        ranks = np.argsort(np.argsort(sizes, kind="stable"))
        # Count a pair only where its larger set is the probe, which happens in exactly one tile.
        is_candidate = np.outer(
            tile["is_visitor"].to_numpy(), tile["is_member"].to_numpy()
        ) & (ranks[:, None] > ranks)
        links = is_candidate & (
            100 * overlaps >= similarity.percent * (sizes[:, None] + sizes - overlaps)
        )
        links |= links.T
        n_links = links @ tile["copies"].to_numpy()
        roots = tile["digest"].take(_min_reachable_nodes(links))
        result = {
            "tile": tile["tile"],
            "digest": tile["digest"],
            "root": roots,
            "n_links": n_links,
        }
        return pa.table(result).filter(n_links > 0)

    seats = materialize_columnar(seats)
    tile_texts = join_distinct_texts(texts, seats.select("digest").distinct()).join(
        seats, "digest"
    )
    binary_texts = tile_texts.withColumn("text", F.expr("binary(text)"))
    by_tile = binary_texts.repartition(
        get_shuffle_partitions(seats.sparkSession), "tile"
    ).groupBy("tile")
    schema = "tile array<bigint>, digest binary, root binary, n_links bigint"
    return materialize_columnar(by_tile.applyInArrow(verify_tile, schema))


def _min_reachable_nodes(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable from each node of a small symmetric adjacency matrix."""
    labels = np.arange(len(adjacency))
    while True:
        new_labels = labels[np.where(adjacency, labels, labels[:, None]).min(axis=1)]
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels
