"""Group near-duplicate documents using an inverted index over MinHash signature coordinates.

1. Documents with identical shingle sets are linked to one representative, and only that one is
   processed further.
2. Each representative is indexed by its (coordinate, value) pairs. Two signatures that agree in
   ``t`` of ``n`` coordinates collide ``c`` times within the ``n - t + c`` rarest postings of
   either, their *prefix*. All other postings, which form the longest posting lists, are dropped.
3. Each document merges the short posting lists in its prefix, skipping ahead to the ids that occur
   ``c`` times (Li, Lu and Lu, 2008). Lists with no such candidate are dropped; long lists are
   excluded from the merge and always kept.
4. Posting lists with the same minimum ``doc_id`` form a *cell*. Within a cell, pairs with ``t``
   matches are verified on their full shingle sets until no more components can be merged.
   Candidate pairs are never materialized.
5. If a cell is too large for one task, documents left unconnected by the first pass are prefiltered
   with compact bitmaps. Only those that may still have a match are compared on their full text.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrille.kernels.ragged import counts_to_offsets
from quadrille.llm.arrays import distinct
from quadrille.llm.blocks import (
    Blocks,
    Columns,
    reply_per_bucket,
    block_bytes,
    hash_to_bucket,
)
from quadrille.llm.frames import (
    apply_text_kernel,
    select_id_and_text,
    checkpoint_and_free_shuffle,
    with_struct_fields,
)
from quadrille.llm.minhash import (
    Bitmaps,
    ShingleSets,
    SimilarityConfig,
    bitmap_word_count,
)
from quadrille.llm.texts import Texts
from quadrille.operators.components import connected_components
from quadrille.plans.limits import task_count_for_rows
from quadrille.plans.skew import lookup_join

_PREFIX_COLLISIONS = 4
_SHORT_LIST_THRESHOLD = 64
# Estimated costs in bytes of text: per posting in a block, per shingle and per document in a tile.
_POSTING_BYTES = 8
_SHINGLE_BYTES = 24
_DOCUMENT_BYTES = 2048


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Near duplicates are grouped into connected components. Each is identified by its smallest
    ``doc_id``, which is the document that is kept. Every edge is verified on the full shingle sets.

    Null, empty or blank texts have no shingles and match nothing, and long texts are not truncated.
    Rows with the same ``doc_id`` are one document, which can match through any of their texts. Rows
    with a null id are kept and have no component. Other columns are ignored, and empty input
    produces an empty result.
    """
    docs = select_id_and_text(docs)
    sketch = apply_text_kernel(
        partial(_compute_sketches, similarity),
        "n_shingles long, digest binary, sign binary",
    )
    sketches = checkpoint_and_free_shuffle(
        with_struct_fields(docs, sketch).drop("text")
    )
    valid_sketches = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    dedup_aggs = F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    num_docs = sketches.count()
    # The prefix posting count bounds the row count of every table below; most are far smaller.
    num_tasks = task_count_for_rows(
        docs.sparkSession, num_docs * _prefix_length(similarity)
    )
    representatives = checkpoint_and_free_shuffle(
        valid_sketches.groupBy("digest", "n_shingles", "sign").agg(*dedup_aggs),
        num_tasks,
    )
    duplicate_digests = representatives.where("copies > 1").selectExpr(
        "digest", "doc_id AS a"
    )
    exact_edges = lookup_join(
        valid_sketches.selectExpr("digest", "doc_id AS b"),
        duplicate_digests,
        ["digest"],
    ).select("a", "b")

    postings = checkpoint_and_free_shuffle(
        _prefix_postings(representatives, num_docs, similarity)
    )
    cells = _cells(
        checkpoint_and_free_shuffle(
            _filter_candidate_postings(postings, _required_collisions(similarity)),
            num_tasks,
        ),
        num_tasks,
    )
    edges = _find_verified_links(cells, docs, similarity, num_tasks).union(exact_edges)
    edges = edges.coalesce(task_count_for_rows(docs.sparkSession, num_docs))
    components = connected_components(edges).selectExpr("node AS doc_id", "component")
    return (
        sketches.select("doc_id", "n_shingles")
        .join(components, "doc_id", "left")
        .selectExpr(
            "doc_id", "n_shingles", "coalesce(component, doc_id) AS component_id"
        )
        .withColumn("kept", F.expr("doc_id <=> component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs`` to one row per component of :func:`group_near_duplicates`.

    If several rows share the kept id, the one whose text sorts first is retained. Rows with a null
    id are always retained.
    """
    kept_ids = group_near_duplicates(docs, similarity).where("kept").select("doc_id")
    first_row = F.min_by(F.struct("*"), F.struct("text")).alias("row")
    deduplicated = (
        docs.join(kept_ids, "doc_id", "semi")
        .groupBy("doc_id")
        .agg(first_row)
        .select("row.*")
    )
    return docs.where("doc_id IS NULL").unionByName(deduplicated)


def _compute_sketches(similarity: SimilarityConfig, texts: Texts) -> list:
    shingle_sets = ShingleSets.of(texts, similarity.shingle_words)
    matrices = shingle_sets.digests(), shingle_sets.signatures(similarity.coordinates)
    return [
        shingle_sets.sizes,
        *([row.tobytes() for row in matrix] for matrix in matrices),
    ]


def _required_collisions(similarity: SimilarityConfig) -> int:
    return min(_PREFIX_COLLISIONS, similarity.min_matches)


def _prefix_length(similarity: SimilarityConfig) -> int:
    return (
        similarity.coordinates
        - similarity.min_matches
        + _required_collisions(similarity)
    )


def _prefix_postings(
    representatives: DataFrame, num_docs: int, similarity: SimilarityConfig
) -> DataFrame:
    """Return each document's prefix postings and their list lengths, excluding singleton lists."""
    num_coordinates = similarity.coordinates
    prefix_length = _prefix_length(similarity)
    signatures = representatives.select("doc_id", "n_shingles", "sign")
    blocks = Blocks.of(signatures, num_docs * num_coordinates * _POSTING_BYTES)
    num_buckets = blocks.count

    def get_posting_keys(block: pa.Table) -> np.ndarray:
        values = (
            Texts.of(block["sign"]).data.view(np.uint32).reshape(-1, num_coordinates)
        )
        return _list_key(values, np.arange(num_coordinates, dtype=np.uint16))

    def count_block_postings(block: pa.Table) -> tuple[np.ndarray, Columns]:
        keys, counts = np.unique(get_posting_keys(block), return_counts=True)
        columns = [
            (keys >> 32).astype(np.uint32),
            keys.astype(np.uint16),
            counts.astype(np.uint32),
        ]
        return hash_to_bucket(keys, num_buckets), columns

    def merge_counts(
        _: np.ndarray, values: np.ndarray, coordinates: np.ndarray, counts: np.ndarray
    ) -> Columns:
        list_indices = distinct(_list_key(values, coordinates))[1]
        return [np.bincount(list_indices, counts).astype(np.int64)[list_indices]]

    def select_prefix(block: pa.Table, block_replies: Columns) -> pa.Table:
        keys = get_posting_keys(block)
        lengths = block_replies[0][distinct(keys.ravel())[1]].reshape(keys.shape)
        rarest = np.argsort(lengths, axis=1, kind="stable")[:, :prefix_length]
        can_match = (lengths > 1).sum(axis=1, keepdims=True) >= similarity.min_matches
        keys, lengths = (
            np.take_along_axis(matrix, rarest, axis=1) for matrix in (keys, lengths)
        )
        is_candidate = (lengths > 1) & can_match
        postings = block.select(["doc_id", "n_shingles"]).take(
            np.nonzero(is_candidate)[0]
        )
        postings = postings.append_column(
            "list", pa.array(keys[is_candidate].view(np.int64))
        )
        return postings.append_column("length", pa.array(lengths[is_candidate]))

    replies = reply_per_bucket(
        blocks.ask(count_block_postings), num_buckets, merge_counts
    )
    return blocks.finish(
        replies, select_prefix, "doc_id long, n_shingles long, list long, length long"
    )


def _list_key(values: np.ndarray, coordinates: np.ndarray) -> np.ndarray:
    return values.astype(np.uint64) << 32 | coordinates


def _filter_candidate_postings(postings: DataFrame, min_collisions: int) -> DataFrame:
    """Keep all postings in long lists, and those in short lists that contain a candidate match.

    In the sorted merge of a document's lists, an id occurs at least ``min_collisions`` times if and
    only if the same id appears ``min_collisions - 1`` positions later.
    """
    is_short = F.col("length") <= _SHORT_LIST_THRESHOLD
    short_lists = postings.where(is_short).groupBy("list")
    short_lists = short_lists.agg(
        F.expr("collect_list(struct(doc_id, n_shingles)) AS members")
    )
    probes = (
        short_lists.where("size(members) > 1")
        .selectExpr("inline(members)", "list", "members.doc_id AS ids")
        .groupBy("doc_id", "n_shingles")
        .agg(
            F.expr(
                "collect_list(struct(list, array_remove(ids, doc_id) AS others)) AS lists"
            )
        )
    )
    candidate_ids_sql = (
        f"filter(merged, (id, at) -> id = get(merged, at + {min_collisions - 1}))"
    )
    candidate_postings = (
        probes.withColumn(
            "merged", F.explode(F.array(F.sort_array(F.flatten("lists.others"))))
        )
        .withColumn(
            "partners", F.explode(F.array(F.array_distinct(F.expr(candidate_ids_sql))))
        )
        .withColumn(
            "lists",
            F.expr("filter(lists, own -> arrays_overlap(own.others, partners))"),
        )
        .selectExpr("doc_id", "n_shingles", "explode(lists.list) AS list")
    )
    return candidate_postings.unionByName(postings.where(~is_short).drop("length"))


def _cells(postings: DataFrame, num_tasks: int) -> DataFrame:
    """Return ``cell``, ``doc_id`` and ``weight``, the document's fraction of a task's capacity."""
    list_cells = checkpoint_and_free_shuffle(
        postings.groupBy("list").agg(F.min("doc_id").alias("cell")), num_tasks
    )
    doc_bytes = F.max("n_shingles") * _SHINGLE_BYTES + _DOCUMENT_BYTES
    weight = F.least(doc_bytes / block_bytes(postings.sparkSession), F.lit(1.0)).alias(
        "weight"
    )
    return checkpoint_and_free_shuffle(
        lookup_join(postings, list_cells, ["list"])
        .groupBy("cell", "doc_id")
        .agg(weight),
        num_tasks,
    )


def _find_verified_links(
    cells: DataFrame, docs: DataFrame, similarity: SimilarityConfig, num_tasks: int
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect all near duplicates within each cell.

    A cell that is too large for one task is split into slices, and each slice is first compared
    with the cell's lowest-id document. This connects a large cluster of near duplicates in linear
    time. Duplicate rows are dropped before they are joined to tiles.
    """
    members = checkpoint_and_free_shuffle(cells.select("doc_id").distinct(), num_tasks)
    texts = checkpoint_and_free_shuffle(
        lookup_join(docs, members, ["doc_id"]).distinct()
    )
    cells = checkpoint_and_free_shuffle(
        lookup_join(cells, _slice_counts(cells, "slices", num_tasks), ["cell"])
    )
    assigned_slice = F.array(_slice_index("slices"))
    tile_ids = F.when(
        F.col("doc_id") == F.col("cell"), _all_slice_indices("slices")
    ).otherwise(assigned_slice)
    tiles = cells.select(
        "doc_id", "cell", F.explode(tile_ids).alias("tile"), F.expr("doc_id group")
    )
    edges = _link_tiles(tiles, texts, similarity, num_tasks)
    if (oversized_cells := cells.where("slices > 1")).isEmpty():
        return edges
    members = _filter_by_bitmaps(
        _flag_minority_groups(oversized_cells, edges, num_tasks),
        texts,
        similarity,
        num_tasks,
    )
    if members.isEmpty():
        return edges
    tiles = (
        _build_comparison_tiles(members, num_tasks)
        .select("doc_id", "cell", "tile", "group")
        .distinct()
    )
    return edges.union(
        _link_tiles(
            checkpoint_and_free_shuffle(tiles, num_tasks), texts, similarity, num_tasks
        )
    )


def _flag_minority_groups(
    oversized_cells: DataFrame, edges: DataFrame, num_tasks: int
) -> DataFrame:
    """Add each document's ``group``, and set ``is_stray`` if it is not the cell's largest group."""
    groups = connected_components(edges).selectExpr(
        "node AS doc_id", "component", "size"
    )
    oversized_cells = oversized_cells.join(groups, "doc_id", "left").fillna(1, "size")
    oversized_cells = checkpoint_and_free_shuffle(
        oversized_cells.withColumn("group", F.coalesce("component", "doc_id")),
        num_tasks,
    )
    largest_groups = oversized_cells.groupBy("cell").agg(
        F.expr("max(struct(size, group)).group AS largest")
    )
    joined = lookup_join(
        oversized_cells,
        checkpoint_and_free_shuffle(largest_groups, num_tasks),
        ["cell"],
    )
    return joined.selectExpr(
        "cell", "doc_id", "weight", "group", "group != largest AS is_stray"
    )


def _filter_by_bitmaps(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig, num_tasks: int
) -> DataFrame:
    """Keep members whose bitmaps do not rule out a match with another group in their cell."""

    def compute_bitmaps(batch: Texts) -> list:
        shingle_sets = ShingleSets.of(batch, similarity.shingle_words)
        word_counts = bitmap_word_count(shingle_sets.sizes)
        bitmaps = np.split(
            shingle_sets.bitmaps(word_counts), counts_to_offsets(word_counts)[1:-1]
        )
        return [shingle_sets.sizes, [bitmap.tobytes() for bitmap in bitmaps]]

    def find_candidates(tile: pa.Table) -> pa.Table:
        is_probe = tile["is_guest"].to_numpy()
        sides = tile.filter(is_probe), tile.filter(~is_probe)
        candidate_masks = similarity.with_prospects(*map(_read_bitmaps, sides))
        return pa.concat_tables(map(pa.Table.filter, sides, candidate_masks)).select(
            ["cell", "doc_id"]
        )

    member_texts = texts.join(members.select("doc_id"), "doc_id", "semi")
    doc_bitmaps = checkpoint_and_free_shuffle(
        with_struct_fields(
            member_texts, apply_text_kernel(compute_bitmaps, "size long, bits binary")
        ).drop("text")
    )
    weight = (F.octet_length("bits") + _DOCUMENT_BYTES) / block_bytes(
        texts.sparkSession
    )
    member_bitmaps = members.join(doc_bitmaps, "doc_id").withColumn(
        "weight", F.least(weight, F.lit(1.0))
    )
    tiles = _build_comparison_tiles(
        checkpoint_and_free_shuffle(member_bitmaps, num_tasks), num_tasks
    ).repartition(num_tasks, "cell", "tile")
    candidates = tiles.groupBy("cell", "tile").applyInArrow(
        find_candidates, "cell long, doc_id long"
    )
    return checkpoint_and_free_shuffle(
        members.join(candidates.distinct(), ["cell", "doc_id"], "semi"), num_tasks
    )


def _read_bitmaps(rows: pa.Table) -> Bitmaps:
    bits = np.frombuffer(b"".join(rows["bits"].to_pylist()), np.uint64)
    return Bitmaps(rows["size"].to_numpy(), rows["group"].to_numpy(), bits)


def _build_comparison_tiles(members: DataFrame, num_tasks: int) -> DataFrame:
    """Tile the cross join of each cell's minority-group documents with all of its members.

    ``is_guest`` marks the minority-group (probe) side.
    """
    slice_count_exprs = (
        "ceil(sum(weight)) AS slices",
        "ceil(sum(IF(is_stray, weight, 0))) AS visits",
    )
    counts = (
        members.groupBy("cell").agg(*map(F.expr, slice_count_exprs)).where("visits > 0")
    )
    members = lookup_join(
        members, checkpoint_and_free_shuffle(counts, num_tasks), ["cell"]
    )
    probe_side = members.where("is_stray").withColumn("visit", _slice_index("visits"))
    build_side = members.withColumn("slice", _slice_index("slices"))
    probe_side = probe_side.withColumns(
        {"slice": F.explode(_all_slice_indices("slices")), "is_guest": F.lit(True)}
    )
    build_side = build_side.withColumns(
        {"visit": F.explode(_all_slice_indices("visits")), "is_guest": F.lit(False)}
    )
    tiles = probe_side.unionByName(build_side).withColumn(
        "tile", F.expr("visit * slices + slice")
    )
    return tiles.drop("weight", "is_stray", "slice", "slices", "visit", "visits")


def _slice_counts(members: DataFrame, output_col: str, num_tasks: int) -> DataFrame:
    return checkpoint_and_free_shuffle(
        members.groupBy("cell").agg(F.ceil(F.sum("weight")).alias(output_col)),
        num_tasks,
    )


def _slice_index(count_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), count_col)


def _all_slice_indices(count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_col) - 1)


def _link_tiles(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig, num_tasks: int
) -> DataFrame:
    def find_edges(tile: pa.Table) -> pa.Table:
        pairs = similarity.links(Texts.of(tile["text"]), tile["group"].to_numpy())
        endpoints = tile["doc_id"].to_numpy()[np.array(pairs, np.int64).reshape(-1, 2)]
        return pa.table({"a": endpoints[:, 0], "b": endpoints[:, 1]})

    members = tiles.join(texts, "doc_id").repartition(num_tasks, "cell", "tile")
    edges = checkpoint_and_free_shuffle(
        members.groupBy("cell", "tile").applyInArrow(find_edges, "a long, b long"),
        num_tasks,
    )
    return edges.coalesce(task_count_for_rows(edges.sparkSession, edges.count()))
