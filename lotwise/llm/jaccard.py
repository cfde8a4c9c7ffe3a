"""Exact Jaccard similarity join on word n-grams, computed as a blocked sparse matrix product.

Let ``A`` have a row per document and a column per n-gram (shingle). The intersection sizes are
``A @ A.T``, and only the blocks of that product that can contain a match are computed:

1. Count shingle document frequencies and apply prefix filtering (Bayardo et al., 2007). A row of
   size ``n`` must share ``ceil(t * n)`` shingles with a match, so the two overlap in their prefixes
   of the ``n - ceil(t * n) + 1`` rarest shingles. Rows whose prefix shingles occur nowhere else are
   pruned, which removes most rows.
2. Pick a leader row for each prefix shingle, and group shingles by leader. Every matching pair of
   rows shares at least one group.
3. Split the groups into tiles. Each tile computes pairwise overlaps, discards pairs below the
   minimum overlap for their set sizes, and returns a spanning forest of the rest.

Identical sets are deduplicated to one row of ``A``. For a very large group of near duplicates, the
band of tiles along the diagonal is processed first; only rows outside the largest component are
then compared with all others. N-grams are compared by 64-bit hash.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    size,
    struct,
    xxhash64,
)

from lotwise.llm.arrays import (
    to_binary_column,
    from_binary_column,
    sizes_to_offsets,
    distinct,
    group_sums,
    mix64,
    offsets_to_group_ids,
    concat_ranges,
    run_offsets,
)
from lotwise.llm.blocks import BLOCK_BYTES, Block, Blocks
from lotwise.llm.components import (
    connected_components,
    find_component_roots,
    with_component_ids,
    with_roots,
)
from lotwise.llm.tally import aggregate_by_key, read_block_totals
from lotwise.llm.tasks import (
    Columns,
    select_id_and_text,
    map_groups,
    materialize_rows,
    materialize_with_cleanup,
)
from lotwise.llm.text import Texts, ngram_hashes
from lotwise.llm.tiles import (
    TILE_KEYS,
    all_tiles,
    band_tiles,
    partition_into_chunks,
    get_chunk_positions,
)
from lotwise.operators.joins import lookup_join

_BYTES_PER_WORD = 6
_CHUNK_ENTRIES = 500_000
_PANEL_COLUMNS = 2048
_FOREST_SCHEMA = "node binary, root binary"
_ROWS_SCHEMA = (
    "block long, position int, doc_id long, n_shingles long, node binary, "
    "rarest array<long>, shared binary"
)


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Match criteria and partitioning settings. Partitioning does not affect results."""

    words: int = 5
    threshold: float = 0.8
    block_bytes: int = BLOCK_BYTES
    chunk_rows: int = 512

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word or more, and a threshold above 0 and up to 1."
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so that pairs at the threshold compare exactly."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


def jaccard_components(
    docs: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (smallest connected id).

    Words are split on ASCII whitespace, ignoring ASCII case. Each document is represented by its
    set of shingles; a text shorter than one shingle uses its whole word sequence. Two documents
    match if their Jaccard similarity meets the threshold. Texts without words never match.
    Matching uses only the text, so rows with the same id may be in different components.
    ``component_id`` is null if all ids in the component are null.
    """

    def build():
        matrix = _IncidenceMatrix(
            Blocks.of(select_id_and_text(docs), join.block_bytes), join
        )
        labelled = with_component_ids(matrix.members, matrix.components(), "doc_id")
        return labelled.select("doc_id", "n_shingles", "component_id")

    return materialize_with_cleanup(docs.sparkSession, "jaccard-components", build)


def drop_near_duplicates(
    docs: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each component from ``jaccard_components``.

    If several rows have that id, only one is kept. Texts without words are always kept.
    """
    blocks = Blocks.of(docs, join.block_bytes)

    def build():
        sort_key = struct(col("doc_id").isNull(), "doc_id", "node", "block", "position")
        matrix = _IncidenceMatrix(blocks, join)
        components = with_roots(matrix.members, matrix.components()).groupBy("root")
        representatives = components.agg(F.min(sort_key).alias("first"))
        return representatives.select("first.block", "first.position")

    kept_positions = materialize_with_cleanup(blocks.spark, "kept-documents", build)
    return blocks.rewrite(
        kept_positions,
        lambda block, selected: block.rows.take(np.sort(selected["position"])),
    )


def find_similar_pairs(
    docs: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Return the edges of ``jaccard_components`` as ``doc_id``, ``other_id`` and ``jaccard``.

    Documents with identical shingle sets are represented by their smallest id. Each duplicate is
    paired only with its representative, and each match between different sets is returned once,
    between their representatives. ``doc_id`` is the smaller id. Rows with a null id cannot be
    identified and are excluded.
    """
    docs_with_ids = select_id_and_text(docs).dropna(subset="doc_id")

    def build():
        matrix = _IncidenceMatrix(Blocks.of(docs_with_ids, join.block_bytes), join)
        min_ids = matrix.members.groupBy("node").agg(F.min("doc_id").alias("one"))
        min_ids = materialize_rows(min_ids, "representatives")
        duplicates = lookup_join(matrix.members, min_ids, "node").filter("doc_id > one")
        other_min_ids = min_ids.selectExpr("node AS other_node", "one AS other")
        edges = lookup_join(
            lookup_join(matrix.links(), min_ids, "node"), other_min_ids, "other_node"
        )
        pairs = edges.select(least("one", "other"), greatest("one", "other"), "jaccard")
        pairs = pairs.union(duplicates.select("one", "doc_id", lit(1.0)))
        return pairs.toDF("doc_id", "other_id", "jaccard").distinct()

    return materialize_with_cleanup(docs.sparkSession, "similar-pairs", build)


class _IncidenceMatrix:
    """Incidence matrix rows that pass the prefix filter, partitioned into groups and chunks.

    ``members`` maps every document to the ``node`` that identifies its shingle set.
    """

    def __init__(self, blocks: Blocks, join: JaccardJoinConfig) -> None:
        def count_shingles(block):
            shingles, _, columns = _build_incidence_matrix(block, join.words)
            return shingles, np.bincount(columns, minlength=len(shingles))

        def summarize_block(block, totals):
            return _summarize_shingle_sets(block, read_block_totals(totals), join)

        counts = materialize_rows(
            aggregate_by_key(blocks, count_shingles, _BYTES_PER_WORD), "shingle-counts"
        )
        shingle_sets = materialize_rows(
            blocks.join(counts, summarize_block, _ROWS_SCHEMA), "shingle-sets"
        )
        candidates = shingle_sets.filter(size("rarest") > 0).drop(
            "block", "position", "doc_id"
        )
        self.members = shingle_sets.drop("rarest", "shared")
        self._join = join
        self._rows = materialize_rows(candidates.dropDuplicates(["node"]), "rows")
        entry_fraction = least(col("n_shingles") / _CHUNK_ENTRIES, lit(1.0))
        self._share = greatest(entry_fraction, lit(1 / join.chunk_rows))
        self._chunked = materialize_rows(
            partition_into_chunks(
                _explode_prefix_groups(self._rows), lit(True), self._share
            ),
            "groups",
        )

    def links(self) -> DataFrame:
        """Return every matching pair of nodes, once per group that contains both."""
        schema = "node binary, other_node binary, jaccard double"
        return self._multiply(self._chunked, all_tiles, _find_tile_pairs, schema)

    def components(self) -> DataFrame:
        """Compute the ``connected_components`` of the nodes, skipping redundant tiles."""
        band_components = connected_components(
            self._multiply(
                self._chunked, band_tiles, _build_spanning_forest, _FOREST_SCHEMA
            )
        )
        large_groups = self._chunked.filter("chunks > 2").select(
            "group", "node", "n_shingles"
        )
        if large_groups.isEmpty():
            return band_components
        labelled = with_roots(large_groups, band_components)
        component_sizes = labelled.groupBy("group", "root").count()
        main_roots = component_sizes.groupBy("group").agg(
            F.max(struct("count", "root"))["root"].alias("main")
        )
        with_main_root = materialize_rows(
            lookup_join(labelled, main_roots, "group"), "unfinished-groups"
        )
        rechunked = partition_into_chunks(
            with_main_root, col("root") != col("main"), self._share
        )
        extra_edges = self._multiply(
            rechunked, all_tiles, _build_spanning_forest, _FOREST_SCHEMA
        )
        return connected_components(band_components.union(extra_edges))

    def _multiply(
        self,
        chunked: DataFrame,
        make_tiles: Callable[[DataFrame], DataFrame],
        process_tile: Callable[..., Columns],
        schema: str,
    ) -> DataFrame:
        tiles = make_tiles(chunked.join(self._rows.select("node", "shared"), "node"))
        edges = map_groups(
            tiles, TILE_KEYS, partial(process_tile, join=self._join), schema
        )
        return materialize_rows(edges, "links")


def _explode_prefix_groups(rows: DataFrame) -> DataFrame:
    """Emit each row once per group that contains one of its prefix shingles."""
    entries = rows.select("node", "n_shingles", explode("rarest").alias("shingle"))
    leaders = (
        entries.groupBy("shingle")
        .agg(F.min(xxhash64("node")).alias("group"), F.count("*").alias("rows"))
        .filter("rows > 1")
    )
    grouped = lookup_join(entries, leaders, "shingle", "inner")
    return materialize_rows(
        grouped.select("group", "node", "n_shingles").distinct(), "group-members"
    )


def _build_incidence_matrix(
    block: Block, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's sorted distinct shingles and COO row and column indices, ordered by row."""
    words = Texts.of(block.rows["text"]).words()
    word_counts = np.diff(words.bounds)
    hashes = [words.ngrams(shingle_size)[0]]
    rows = [
        offsets_to_group_ids(
            sizes_to_offsets(np.maximum(word_counts - shingle_size + 1, 0))
        )
    ]
    for count in range(1, shingle_size):
        short_rows = np.flatnonzero(word_counts == count)
        word_hashes = words.hashes[
            concat_ranges(words.bounds[short_rows], word_counts[short_rows])
        ]
        hashes.append(ngram_hashes(word_hashes, count)[::count])
        rows.append(short_rows)
    shingles, columns = np.unique(np.concatenate(hashes), return_inverse=True)
    entries = distinct(np.concatenate(rows) << 32 | columns)
    return shingles, entries >> 32, entries & 0xFFFFFFFF


def _summarize_shingle_sets(
    block: Block, shingle_counts: np.ndarray, join: JaccardJoinConfig
) -> Columns:
    """Hash each document's set to a 128-bit ``node``, and include the shingles of candidates."""
    shingles, rows, columns = _build_incidence_matrix(block, join.words)
    hashes = shingles[columns]
    doc_freq = shingle_counts[columns]
    positions = np.arange(len(block.rows))
    sizes = np.bincount(rows, minlength=len(positions))

    hash_parts = np.column_stack(
        [group_sums(h, sizes_to_offsets(sizes)) for h in (hashes, mix64(hashes))]
    )
    # Empty sets must not match each other, so key them by block number and position.
    hash_parts[sizes == 0, 0], hash_parts[sizes == 0, 1] = (
        block.number,
        positions[sizes == 0],
    )
    nodes = to_binary_column(hash_parts.ravel(), 2 * np.arange(len(positions) + 1))

    numerator, denominator = join.ratio
    max_unmatched = sizes * (denominator - numerator) // denominator
    singleton_counts = np.bincount(rows[doc_freq == 1], minlength=len(positions))
    is_first_copy = pc.index_in(nodes, nodes).to_numpy() == positions
    prefix_lengths = (
        np.clip(max_unmatched + 1 - singleton_counts, 0, sizes) * is_first_copy
    )

    shared = np.flatnonzero((doc_freq > 1) & (prefix_lengths > 0)[rows])
    shared = shared[np.lexsort((doc_freq[shared], rows[shared]))]
    offsets = sizes_to_offsets(np.bincount(rows[shared], minlength=len(positions)))
    prefix_hashes = hashes[shared[concat_ranges(offsets[:-1], prefix_lengths)]].view(
        np.int64
    )
    return {
        "block": np.full(len(positions), block.number),
        "position": positions,
        "doc_id": block.rows["doc_id"],
        "n_shingles": sizes,
        "node": nodes,
        "rarest": pa.ListArray.from_arrays(
            sizes_to_offsets(prefix_lengths).astype(np.int32), prefix_hashes
        ),
        "shared": to_binary_column(hashes[shared], offsets),
    }


def _find_tile_edges(
    tile: pa.Table, join: JaccardJoinConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row positions and Jaccard similarity of each pair that meets the threshold."""
    left, right = get_chunk_positions(tile)
    sizes = tile["n_shingles"].to_numpy()
    overlaps = _count_overlaps(
        *from_binary_column(tile["shared"], np.uint64), left, right
    )
    numerator, denominator = join.ratio
    is_match = overlaps * (numerator + denominator) >= numerator * (
        sizes[left, None] + sizes[right]
    )
    src, dst = np.nonzero(
        np.triu(is_match, 1) if np.array_equal(left, right) else is_match
    )
    src, dst, intersection = left[src], right[dst], overlaps[src, dst]
    return src, dst, intersection / (sizes[src] + sizes[dst] - intersection)


def _find_tile_pairs(tile: pa.Table, join: JaccardJoinConfig) -> Columns:
    src, dst, jaccard = _find_tile_edges(tile, join)
    nodes = tile["node"]
    return {"node": nodes.take(src), "other_node": nodes.take(dst), "jaccard": jaccard}


def _build_spanning_forest(tile: pa.Table, join: JaccardJoinConfig) -> Columns:
    """Reduce a tile's edges to a minimal set of node-to-root edges with the same connectivity."""
    src, dst, _ = _find_tile_edges(tile, join)
    roots = find_component_roots(len(tile), src, dst)
    leaves = np.flatnonzero(roots != np.arange(len(tile)))
    return {"node": tile["node"].take(leaves), "root": tile["node"].take(roots[leaves])}


def _count_overlaps(
    shingles: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute ``A[left] @ A[right].T`` for sparse rows. Self-overlap entries are not valid."""
    num_rows = len(offsets) - 1
    order = np.argsort(shingles)
    rows = offsets_to_group_ids(offsets)[order]
    column_offsets = run_offsets(shingles[order])
    column_counts = np.diff(column_offsets)
    is_dense = column_counts > max(num_rows // 32, 4)

    # For sparse columns, increment the overlap of every pair of rows in the column.
    pair_counts = np.zeros(num_rows * num_rows, np.int64)
    entries = concat_ranges(
        column_offsets[:-1][~is_dense], column_counts[~is_dense] - 1
    )
    other_entries = entries + 1
    last_entry = np.repeat(column_offsets[1:] - 1, column_counts)
    while len(entries):
        np.add.at(pair_counts, rows[entries] * num_rows + rows[other_entries], 1)
        has_next = other_entries < last_entry[entries]
        entries = entries[has_next]
        other_entries = other_entries[has_next] + 1
    pair_matrix = pair_counts.reshape(num_rows, num_rows)
    overlaps = (pair_matrix + pair_matrix.T)[np.ix_(left, right)]

    # For dense columns, matrix multiplication in panels is faster.
    dense_columns = np.flatnonzero(is_dense)
    for start in range(0, len(dense_columns), _PANEL_COLUMNS):
        columns = dense_columns[start : start + _PANEL_COLUMNS]
        panel = np.zeros((num_rows, len(columns)), np.float32)
        nonzero_rows = rows[
            concat_ranges(column_offsets[columns], column_counts[columns])
        ]
        panel[
            nonzero_rows, offsets_to_group_ids(sizes_to_offsets(column_counts[columns]))
        ] = 1
        overlaps += (panel[left] @ panel[right].T).astype(np.int64)
    return overlaps
