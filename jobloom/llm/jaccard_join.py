"""Group near-duplicate documents using an exact Jaccard similarity join on their word n-grams.

1. Texts that share too few shingles with the rest of the corpus cannot match and are filtered out.
2. Two similar sets must share one of their rarest shingles (the prefix filter), so each set is assigned
   to the cells of its rarest shingles. A shingle's cell is the first set in its inverted list.
3. Each cell builds an inverted index and runs a T-occurrence search for each of its sets.

A search skips sets already in the query's connected component, and large cells are split into tiles, so the
cost of a near-duplicate group is linear in its size. Only the sets left outside a large cell's largest
component are then searched against all of its tiles. ``similar_texts`` skips nothing and returns every similar pair.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from jobloom.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    Words,
    mix,
    sizes_to_offsets,
    ranges,
)
from jobloom.llm.columns import (
    record,
    unused_column_name,
    materialize_compressed,
    materialize_compressed_with,
)
from jobloom.llm.copies import DistinctTexts
from jobloom.llm.fingerprints import find_repeated_fingerprints
from jobloom.llm.inverted_lists import InvertedLists
from jobloom.operators.components import find_connected_components
from jobloom.operators.ranking import argmax
from jobloom.operators.skew import join_lookup

# A cell is split into tiles of about this many sets or shingles, whichever yields more tiles.
TILE_SETS = 128
TILE_SHINGLES = 500_000

_TYPICAL_WORD_BYTES = 6


def shingle_sets(texts: Ragged, size: int) -> Ragged:
    """Return the distinct 64-bit hashes of each text's ``size``-word shingles. A shorter non-blank text is one shingle."""
    is_upper = (texts.values >= ord("A")) & (texts.values <= ord("Z"))
    word_hashes = Words.of(
        Ragged(texts.values + is_upper * np.uint8(ord("a") - ord("A")), texts.offsets)
    ).hashes()
    ngram_hashes = word_hashes
    for _ in range(size - 1):
        ngram_hashes = Ragged(
            word_hashes.values + ngram_hashes.following() * GOLDEN_GAMMA,
            word_hashes.offsets,
        )
    counts = np.maximum(word_hashes.sizes - size + 1, word_hashes.sizes > 0)
    return Ragged(
        mix(ngram_hashes.values[ranges(word_hashes.offsets[:-1], counts)]),
        sizes_to_offsets(counts),
    ).distinct()


def _prefilter_shingle_sets(texts: DistinctTexts, size: int, percent: int) -> DataFrame:
    """Return ``text_id``, ``n_shingles`` and ``shingles``, leaving ``shingles`` empty if too few occur elsewhere."""

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(Ragged.of_texts(batch["text"]), size)
            is_candidate = 100 * batch["shared"].to_numpy() >= percent * sets.sizes
            candidate_sets = Ragged(
                sets.values[is_candidate[sets.rows]].view(np.int64),
                sizes_to_offsets(sets.sizes * is_candidate),
            )
            yield pa.record_batch(
                {
                    "text_id": batch["text_id"],
                    "n_shingles": sets.sizes,
                    "shingles": candidate_sets.to_lists(),
                }
            )

    if size < 1 or not 0 < percent <= 100:
        raise ValueError("shingle_words must be positive, and percent from 1 to 100")
    expected_count = texts.total_bytes // _TYPICAL_WORD_BYTES
    repeated = find_repeated_fingerprints(
        texts.rows, lambda batch: shingle_sets(batch, size), expected_count
    )
    shared_counts = repeated.select(
        "owner", F.size("tags").cast("bigint").alias("shared")
    )
    index_rows = materialize_compressed(
        texts.index.select("text_id", "owner", "digest")
        .join(shared_counts, "owner", "left")
        .fillna({"shared": 0})
    )
    return materialize_compressed(
        texts.fetch(index_rows).mapInArrow(
            compute_shingles,
            "text_id bigint, n_shingles bigint, shingles array<bigint>",
        )
    )


def _tile_count() -> Column:
    return ceil(greatest(count("*") / TILE_SETS, F.sum("n_shingles") / TILE_SHINGLES))


def _cell_members(sets: DataFrame, percent: int) -> DataFrame:
    """Return the sets in each ``cell``, each with its count of shingles ``shared`` with any other set."""
    postings = sets.select(
        "text_id", "n_shingles", explode("shingles").alias("shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("length"), F.min("text_id").alias("cell")
    )
    runs = sort_array(collect_list(struct("length", "cell", "count")))
    runs_by_set = (
        join_lookup(
            postings,
            materialize_compressed(shingle_stats.filter(col("length") > 1)),
            ["shingle"],
        )
        .groupBy("text_id", "n_shingles", "length", "cell")
        .count()
        .groupBy("text_id", "n_shingles")
        .agg(F.sum("count").alias("shared"), runs.alias("runs"))
    )
    # Shingles are ordered by document frequency, then by cell. Those unique to one set come first.
    cells = flatten(
        transform(
            "runs", lambda run: array_repeat(run["cell"], run["count"].cast("int"))
        )
    )
    prefix_length = col("shared") - ceil(percent * col("n_shingles") / 100) + 1
    cell = explode(
        array_distinct(F.slice(cells, 1, greatest(prefix_length, lit(0)).cast("int")))
    )
    return materialize_compressed(
        runs_by_set.select("text_id", "n_shingles", "shared", cell.alias("cell"))
    )


def _find_spanning_edges(tile: pa.Table, percent: int) -> pa.Table:
    """Find edges that merge different components by searching each query against the indexed sets before it."""
    tile = tile.sort_by([("is_indexed", "descending"), ("text_id", "ascending")])
    inverted_index = InvertedLists(
        Ragged.of_lists(tile["shingles"].combine_chunks()), percent
    )
    ids = tile["text_id"].to_numpy()
    is_indexed = tile["is_indexed"].to_numpy()
    components = tile["component"].to_numpy().copy()
    edges = []
    for query_idx in np.flatnonzero(tile["is_query"].to_numpy()):
        candidate_mask = is_indexed & (np.arange(len(ids)) < query_idx)
        while (
            match_idx := inverted_index.first_match(
                query_idx, candidate_mask & (components != components[query_idx])
            )
        ) is not None:
            components[components == components[query_idx]] = components[match_idx]
            candidate_mask[:match_idx] = False
            edges.append((query_idx, match_idx))
    endpoints = ids[np.array(edges, np.int64).reshape(-1, 2)]
    return pa.table({"a": endpoints[:, 0], "b": endpoints[:, 1]})


def _find_all_edges(tile: pa.Table, percent: int) -> pa.Table:
    """Find all edges between each query and the indexed sets with a smaller id."""
    sets = Ragged.of_lists(tile["shingles"].combine_chunks())
    inverted_index = InvertedLists(sets, percent)
    ids = tile["text_id"].to_numpy()
    is_indexed = tile["is_indexed"].to_numpy()
    edges = [
        (match_idx, query_idx, n_common)
        for query_idx in np.flatnonzero(tile["is_query"].to_numpy())
        for match_idx, n_common in inverted_index.matches(
            query_idx, is_indexed & (ids < ids[query_idx])
        )
    ]
    a, b, n_common = np.array(edges, np.int64).reshape(-1, 3).T
    return pa.table(
        {
            "a": ids[a],
            "b": ids[b],
            "n_common": n_common,
            "n_union": sets.sizes[a] + sets.sizes[b] - n_common,
        }
    )


def _group_by_tile_pair(assignments: DataFrame, sets: DataFrame) -> GroupedData:
    """Join shingles onto the tile assignments and group by ``cell``, ``query_tile`` and ``indexed_tile``."""
    with_shingles = join_lookup(
        assignments, sets.select("text_id", "shingles"), ["text_id"]
    )
    return with_shingles.groupBy("cell", "query_tile", "indexed_tile")


def _search_tile_pairs(
    assignments: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Return enough edges (``a``, ``b``) to span the connected components within each tile pair."""

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_spanning_edges(tile, percent)

    return _group_by_tile_pair(assignments, sets).applyInArrow(
        find_edges, "a bigint, b bigint"
    )


def _assign_tiles(
    members: DataFrame,
    query_tile: Column,
    indexed_tile: Column,
    is_query: bool,
    is_indexed: bool,
) -> DataFrame:
    tile_cols = query_tile.alias("query_tile"), indexed_tile.alias("indexed_tile")
    role_cols = lit(is_query).alias("is_query"), lit(is_indexed).alias("is_indexed")
    return members.select("cell", "text_id", "component", *tile_cols, *role_cols)


def _hash_to_tile(tiles: str) -> Column:
    return pmod(xxhash64("text_id"), col(tiles))


def _explode_tiles(tiles: str) -> Column:
    return explode(sequence(lit(0), col(tiles) - 1))


def _find_cross_tile_edges(
    members: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Search the sets outside each cell's largest ``component`` against all tiles of that cell."""
    largest_components = (
        members.groupBy("cell", "component")
        .count()
        .groupBy("cell")
        .agg(argmax("component", "count").alias("main"))
    )
    unmerged_members = materialize_compressed(
        join_lookup(
            members, materialize_compressed(largest_components), ["cell"]
        ).filter(col("component") != col("main"))
    )
    query_tile_counts = materialize_compressed(
        unmerged_members.groupBy("cell").agg(_tile_count().alias("query_tiles"))
    )
    queries = _assign_tiles(
        join_lookup(unmerged_members, query_tile_counts, ["cell"]),
        _hash_to_tile("query_tiles"),
        _explode_tiles("tiles"),
        True,
        False,
    )
    indexed = _assign_tiles(
        join_lookup(members, query_tile_counts, ["cell"]),
        _explode_tiles("query_tiles"),
        _hash_to_tile("tiles"),
        False,
        True,
    )
    return _search_tile_pairs(queries.unionByName(indexed), sets, percent)


def _join_component_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    joined = df.join(labels.toDF("text_id", "component"), "text_id", "left")
    return joined.withColumn("component", coalesce("component", "text_id"))


def _tiled_members(sets: DataFrame, percent: int) -> tuple[DataFrame, int]:
    """Return the sets in each ``cell`` with the cell's tile count (``tiles``), and the number of multi-tile cells."""
    members = _cell_members(sets, percent)
    cell_stats = members.groupBy("cell").agg(
        F.min("n_shingles").alias("smallest"), _tile_count().alias("tiles")
    )
    large_cells, (n_large_cells,) = materialize_compressed_with(
        cell_stats.filter(col("tiles") > 1), count("*")
    )
    can_meet_threshold = (100 + percent) * col("shared") >= percent * (
        col("n_shingles") + col("smallest")
    )
    return (
        join_lookup(members, large_cells, ["cell"], "left")
        .fillna({"smallest": 0, "tiles": 1})
        .filter(can_meet_threshold),
        n_large_cells,
    )


def _find_components(sets: DataFrame, percent: int) -> DataFrame:
    """Return the connected ``component`` label of each set (``node``) that has at least one edge."""
    members, n_large_cells = _tiled_members(sets, percent)
    # Replicate a quarter of each tile's sets to the next tile to connect large groups across tiles.
    primary_tile = _hash_to_tile("tiles")
    is_replicated = pmod(xxhash64("cell", "text_id"), lit(4)) == 0
    tile = explode(
        array_distinct(
            array(
                primary_tile,
                pmod(primary_tile + is_replicated.cast("int"), col("tiles")),
            )
        )
    )
    singletons = members.withColumn("tile", tile).withColumn(
        "component", col("text_id")
    )
    labels = find_connected_components(
        _search_tile_pairs(
            _assign_tiles(singletons, col("tile"), col("tile"), True, True),
            sets,
            percent,
        )
    )
    if not n_large_cells:
        return labels
    large_cell_members = materialize_compressed(
        _join_component_labels(members.filter(col("tiles") > 1), labels)
    )
    edges, (n_edges,) = materialize_compressed_with(
        _find_cross_tile_edges(large_cell_members, sets, percent), count("*")
    )
    return find_connected_components(edges.union(labels)) if n_edges else labels


def _groups(texts: DistinctTexts, shingle_words: int, percent: int) -> DataFrame:
    """Return each text's ``digest``, ``n_shingles`` and ``component_id``. ``leads`` marks each component's representative."""
    sets = _prefilter_shingle_sets(texts, shingle_words, percent)
    labels = _find_components(sets.filter(F.size("shingles") > 0), percent)
    labelled_texts = _join_component_labels(
        texts.index.join(sets.drop("shingles"), "text_id"), labels
    )
    sort_key = record(
        no_id=col("first_id").isNull(), doc_id=col("first_id"), digest=col("digest")
    )
    matched_texts = texts.index.join(labels.toDF("text_id", "component"), "text_id")
    representatives = materialize_compressed(
        matched_texts.groupBy("component").agg(F.min(sort_key).alias("first"))
    )
    representative = coalesce("first", sort_key)
    return join_lookup(labelled_texts, representatives, ["component"], "left").select(
        "digest",
        "n_shingles",
        representative["doc_id"].alias("component_id"),
        (representative["digest"] == col("digest")).alias("leads"),
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    output: str = "group",
) -> DataFrame:
    """Find connected components of documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Adds or replaces the struct column ``output``, with ``n_shingles`` and ``component_id`` (the minimum id in the
    component). Words are split on ASCII whitespace, with A-Z lowercased. No similar pair is missed.

    Returns one row per input row and preserves other columns. Null or blank texts have no shingles and match nothing.
    Rows with the same id are treated as separate documents. Null ids sort last, so ``component_id`` is null only
    if every id in the group is null. Long texts are not truncated.
    """
    texts = DistinctTexts(documents)
    group = col(output)
    component_id = when(group["n_shingles"] > 0, group["component_id"]).otherwise(
        col("doc_id")
    )
    with_groups = texts.attach(_groups(texts, shingle_words, percent), output)
    return with_groups.withColumn(
        output, record(n_shingles=group["n_shingles"], component_id=component_id)
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the document with the minimum id in each ``near_duplicate_groups`` group, preserving the input schema.

    Ties on id are broken by the smallest SHA-256 of the text. Rows with the same id and text are deduplicated.
    """
    texts = DistinctTexts(documents)
    group_col = unused_column_name(documents, "group")
    group = col(group_col)
    is_representative = group["leads"] & group["component_id"].eqNullSafe(col("doc_id"))
    with_groups = texts.attach(_groups(texts, shingle_words, percent), group_col)
    deduplicated = with_groups.filter(
        is_representative | (group["n_shingles"] == 0)
    ).drop(group_col)
    return (
        deduplicated.dropDuplicates(["doc_id", "text"])
        if texts.has_repeated_rows
        else deduplicated
    )


def similar_texts(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return all similar pairs of distinct texts, for auditing ``near_duplicate_groups`` or tuning its threshold.

    Each text is identified by its minimum document id. A pair is one row: ``doc_id`` and ``other_id`` (smaller first),
    the shingle intersection size (``n_common``), union size (``n_union``) and their ratio ``jaccard``. Work is split
    across tiles, but output is quadratic in the size of a near-duplicate group; computing only the groups is far cheaper.

    Null and blank texts have no matches, and other columns are ignored. Distinct texts may share an id, and a null
    id is placed second. Long texts are not truncated.
    """

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_all_edges(tile, percent)

    texts = DistinctTexts(documents)
    sets = _prefilter_shingle_sets(texts, shingle_words, percent).filter(
        F.size("shingles") > 0
    )
    primary_tile = _hash_to_tile("tiles")
    other_tile = col("other")
    tile_pairs = array(
        record(query_tile=primary_tile, indexed_tile=other_tile),
        record(query_tile=other_tile, indexed_tile=primary_tile),
    )
    members, _ = _tiled_members(sets, percent)
    assignments = (
        members.withColumn("other", _explode_tiles("tiles"))
        .select("cell", "text_id", "tiles", inline(array_distinct(tile_pairs)))
        .withColumns(
            {
                "is_query": col("query_tile") == primary_tile,
                "is_indexed": col("indexed_tile") == primary_tile,
            }
        )
    )
    tile_edges = _group_by_tile_pair(assignments, sets).applyInArrow(
        find_edges, "a bigint, b bigint, n_common bigint, n_union bigint"
    )
    edges = materialize_compressed(tile_edges.distinct())
    for side in ("a", "b"):
        edges = join_lookup(
            edges,
            texts.index.select("text_id", "first_id").toDF(side, f"id_{side}"),
            [side],
        )
    ids = array_sort(array("id_a", "id_b"))
    jaccard = col("n_common") / col("n_union")
    return edges.select(ids[0], ids[1], "n_common", "n_union", jaccard).toDF(
        "doc_id", "other_id", "n_common", "n_union", "jaccard"
    )
