"""Near-duplicate document clustering using fast similarity sketches, LSH banding and exact verification.

Documents that share a sketch band fall into the same bucket. Buckets are never expanded into pairs:

1. Documents with identical shingle sets are linked to the one with the smallest id, and only that one is banded.
2. Buckets with the same minimum id form a candidate group (the `circle` column). Each group is partitioned into
   cells of bounded size, and its minimum-id document is replicated to all of them. A task verifies a cell on the
   full, unhashed shingle sets and emits one edge per merge. This resolves every single-cell group, and nearly all
   of a large cluster of duplicates.
3. A multi-cell group may still span several components, e.g. when its members share only boilerplate. In that case
   prefix filtering (Chaudhuri, Ganti and Kaushik, 2006; Xiao et al., 2008) prunes the documents that cannot match
   another component, and the rest are compared cell by cell. The filter is exact, so no bucket is ever truncated.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.llm.components import connected_components
from foldwise.llm.frames import skew_left_join, split_by_keys, split_duplicate_ids
from foldwise.llm.sketches import band_keys, fast_sketches, shingle_hashes, shingles
from foldwise.llm.texts import (
    select_id_and_text,
    map_texts,
    span_ids,
    span_positions,
    sum_texts,
)
from foldwise.operators.matrices import ColumnSums
from foldwise.runtime import broadcast_model, checkpoint

# Target shingle count per partition of a candidate group, and the bounds on its document count.
PIECE_SHINGLES = 2**15
FEWEST_DOCUMENTS = 16
MOST_DOCUMENTS = 256
COUNTERS = 2**22
_LINK_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity settings: documents match if their `words`-word shingles have at least `percent`% Jaccard similarity.

    A sketch has `bands` times `rows` coordinates. A pair with similarity s shares no band with probability about
    (1 - s^rows)^bands: by default 5e-6 at the threshold, and 5e-8 at 0.8.
    """

    words: int = 5
    percent: int = 75
    bands: int = 32
    rows: int = 4

    def reached(self, overlap, size, other_size):
        """Return whether sets with these sizes and `overlap` meet the threshold. Accepts numbers or columns."""
        return (100 + self.percent) * overlap >= self.percent * (size + other_size)


def group_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates and return one row per document: `(doc_id, n_shingles, component_id, kept)`.

    `component_id` is the smallest id in the connected component, and that document is `kept`. Words are split on
    ASCII whitespace, with A to Z lowercased. Texts are never truncated; one with fewer words than the shingle
    length has a single shingle.

    A null or blank text has no shingles and matches nothing. A row with a null id also matches nothing and is kept
    with a null `component_id`. Rows that share an id are deduplicated to the lexicographically greatest text.
    Empty input returns no rows.
    """
    return _assign_components(_deduplicate_by_id(select_id_and_text(docs)), likeness)


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row, with all input columns, for each document that `group_near_duplicates` keeps."""
    unique_docs = _deduplicate_by_id(docs)
    dropped_ids = checkpoint(
        _assign_components(select_id_and_text(unique_docs), likeness)
        .filter("NOT kept")
        .select("doc_id")
    )
    return split_by_keys(unique_docs, F.col("doc_id"), dropped_ids)[1]


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    duplicates, unique_docs = split_duplicate_ids(docs)
    rows = duplicates.filter("doc_id IS NOT NULL").select(F.struct("*").alias("row"))
    deduped = rows.groupBy("row.doc_id").agg(
        F.max_by("row", F.struct("row.text", F.to_json("row"))).alias("row")
    )
    return unique_docs.union(deduped.select("row.*")).union(
        duplicates.filter("doc_id IS NULL")
    )


def _assign_components(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    schema = "doc_id bigint, size bigint, digest binary, buckets array<bigint>"
    sketches = checkpoint(
        map_texts(docs, partial(_compute_sketches, likeness=likeness), schema)
    )
    tagged = _with_first_id(
        sketches.filter("doc_id IS NOT NULL AND size > 0"), "digest"
    )
    exact_edges = tagged.filter("doc_id != first").select("doc_id", "first")
    banded = tagged.filter("first IS NULL OR doc_id = first").selectExpr(
        "doc_id", "size", "explode(buckets) AS bucket"
    )
    candidate_groups = (
        _with_first_id(banded, "bucket")
        .selectExpr("doc_id", "size", "first AS circle")
        .dropna()
    )
    members = _with_partition_count(checkpoint(candidate_groups.distinct()))
    components = connected_components(
        checkpoint(
            exact_edges.union(
                _verified(_intra_partition_cells(members), docs, likeness)
            )
        )
    )

    unresolved_ids = checkpoint(
        _get_unresolved_ids(members.filter("pieces > 1"), components)
    )
    if unresolved_ids.count():
        texts = checkpoint(split_by_keys(docs, F.col("doc_id"), unresolved_ids)[0])
        candidates = _prefix_candidate_groups(
            _with_component(_build_prefix_index(texts, likeness), components), likeness
        )
        edges = checkpoint(
            _verified(_cross_partition_cells(candidates), texts, likeness)
        )
        if edges.count():
            components = connected_components(components.union(edges))

    assigned = _with_component(
        sketches.selectExpr("doc_id", "size AS n_shingles"), components
    )
    return assigned.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def _compute_sketches(chunk: pa.RecordBatch, likeness: SimilarityConfig) -> dict:
    shingle_sets = shingle_hashes(chunk["text"], likeness.words)
    return {
        "doc_id": chunk["doc_id"],
        "size": [len(shingle_set) for shingle_set in shingle_sets],
        "digest": [xxhash.xxh3_128_digest(shingle_set) for shingle_set in shingle_sets],
        "buckets": list(
            band_keys(
                fast_sketches(shingle_sets, likeness.bands * likeness.rows),
                likeness.bands,
            )
        ),
    }


def _with_first_id(df: DataFrame, key: str) -> DataFrame:
    """Add `first`, the minimum id among rows with the same key, or null if the key is unique."""
    duplicate_keys = (
        df.groupBy(key)
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("rows"))
        .filter("rows > 1")
    )
    return skew_left_join(df, checkpoint(duplicate_keys), key, uses="rows")


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.toDF("doc_id", "component_id"), "doc_id", "left")
    return joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _document_load() -> Column:
    """Return the fraction of a partition that a document of this `size` occupies."""
    return F.greatest(
        F.least(F.col("size") / PIECE_SHINGLES, F.lit(1 / FEWEST_DOCUMENTS)),
        F.lit(1 / MOST_DOCUMENTS),
    )


def _hash_partition_id(pieces: str) -> Column:
    return F.pmod(F.xxhash64("doc_id", "circle"), F.col(pieces))


def _spans_multiple_components() -> Column:
    return F.min("component_id") != F.max("component_id")


def _with_partition_count(members: DataFrame) -> DataFrame:
    """Add `pieces`, the number of partitions in each member's candidate group."""
    counts = members.groupBy("circle").agg(
        F.ceil(F.sum(_document_load())).alias("pieces")
    )
    return skew_left_join(
        members, checkpoint(counts.filter("pieces > 1")), "circle", uses="pieces"
    ).fillna(1, "pieces")


def _intra_partition_cells(members: DataFrame) -> DataFrame:
    """Assign one cell per partition of a candidate group, replicating its minimum-id document to all of them."""
    is_first = F.col("doc_id") == F.col("circle")
    partition_ids = F.when(
        is_first, F.sequence(F.lit(0), F.col("pieces") - 1)
    ).otherwise(F.array(_hash_partition_id("pieces")))
    partitioned = members.withColumn("piece", F.explode(partition_ids))
    return partitioned.selectExpr(
        "doc_id", "doc_id AS component_id", "xxhash64(circle, piece) AS cell"
    )


def _cross_partition_cells(members: DataFrame) -> DataFrame:
    """Assign one cell per partition pair of a candidate group, skipping pairs within its largest (`main`) component."""
    component_loads = members.groupBy("circle", "component_id").agg(
        F.sum(_document_load()).alias("load")
    )
    layouts = component_loads.groupBy("circle").agg(
        F.expr("max_by(component_id, (load, component_id)) AS main"),
        F.expr("ceil(max(load)) AS inside"),
        F.expr("ceil(sum(load) - max(load)) AS outside"),
    )
    joined = skew_left_join(
        members,
        checkpoint(layouts),
        "circle",
        uses="inside + outside",
        entry_bytes="32",
    )
    is_main = F.col("component_id") == F.col("main")
    n_main = F.col("inside")
    n_other = F.col("outside")
    partition_id = F.when(is_main, n_other + _hash_partition_id("inside")).otherwise(
        _hash_partition_id("outside")
    )
    paired_id = F.explode(
        F.sequence(F.lit(0), F.when(is_main, n_other).otherwise(n_other + n_main) - 1)
    )
    pairs = (
        joined.filter(n_other > 0)
        .select("*", partition_id.alias("piece"), paired_id.alias("met"))
        .filter("piece != met")
    )
    return pairs.selectExpr(
        "doc_id",
        "component_id",
        "xxhash64(circle, sort_array(array(piece, met))) AS cell",
    )


def _verified(
    placed: DataFrame, docs: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the edges between components that an exact similarity check confirms within each cell."""

    def verify_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        edges = (
            edge
            for _, cell_rows in groupby(rows, itemgetter(0))
            for edge in _find_component_merges(cell_rows, likeness)
        )
        while edge_batch := list(islice(edges, _LINK_BATCH_SIZE)):
            yield pa.record_batch(
                list(np.array(edge_batch).T), ["component_id", "other_id"]
            )

    cells = checkpoint(
        placed.groupBy("doc_id", "component_id").agg(
            F.collect_list("cell").alias("cells")
        )
    )
    joined = skew_left_join(
        docs, cells, "doc_id", uses="1", entry_bytes="16 + 8 * size(cells)"
    ).filter("cells IS NOT NULL")
    exploded = joined.select(
        F.explode("cells").alias("cell"), "component_id", F.col("text").cast("binary")
    )
    partitioned = exploded.repartition("cell").sortWithinPartitions(
        "cell", "component_id"
    )
    return partitioned.mapInArrow(verify_cells, "component_id bigint, other_id bigint")


def _find_component_merges(
    cell_rows: Iterable[tuple], likeness: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Link each component to the smallest component id reachable within the cell. Rows must be sorted by component.

    Shingle sets are stored as bitsets over the cell's distinct shingles. Comparing two clusters stops at the first match.
    """
    shingle_ids = defaultdict(count().__next__)
    clusters = {}

    def to_bitset(text: bytes) -> tuple[int, int]:
        bit_indices = [
            shingle_ids[shingle] for shingle in shingles(text, likeness.words)
        ]
        return int.from_bytes(
            np.packbits(np.bincount(bit_indices), bitorder="little"), "little"
        ), len(bit_indices)

    def has_match(left: list, right: list) -> bool:
        return any(
            likeness.reached((a & b).bit_count(), m, n)
            for a, m, _ in left
            for b, n, _ in right
        )

    for component, rows in groupby(cell_rows, itemgetter(1)):
        new_members = [(*to_bitset(text), component) for *_, text in rows]
        root, *other_roots = [
            key for key, members in clusters.items() if has_match(new_members, members)
        ] or [component]
        clusters.setdefault(root, []).extend(
            new_members
            + [member for key in other_roots for member in clusters.pop(key)]
        )
    for root, members in clusters.items():
        yield from (
            (component, root)
            for component in {member[2] for member in members} - {root}
        )


def _get_unresolved_ids(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the document ids in candidate groups that span multiple components."""
    group_stats = (
        _with_component(members, components)
        .groupBy("circle")
        .agg(_spans_multiple_components().alias("mixed"), F.count("*").alias("n"))
    )
    return (
        skew_left_join(members, checkpoint(group_stats), "circle", uses="n")
        .filter("mixed")
        .select("doc_id")
        .distinct()
    )


def _build_prefix_index(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return `(doc_id, size, shingle, rest)` for each shingle that could be the rarest one shared by a matching pair.

    `rest` counts the document's shingles from this one on, an upper bound on the overlap. The filter is exact under
    any consistent global order, so frequencies come from a fixed number of hashed counters, which avoids a join.
    """

    def count_shingles(chunk: pa.RecordBatch) -> ColumnSums:
        hashes = np.concatenate(shingle_hashes(chunk["text"], likeness.words))
        slots, counts = np.unique(
            (hashes % COUNTERS).astype(np.int32), return_counts=True
        )
        return ColumnSums(slots, counts[:, None].astype(np.float32), COUNTERS)

    def explode_prefixes(chunk: pa.RecordBatch) -> dict:
        shingle_sets = shingle_hashes(chunk["text"], likeness.words)
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        hashes = np.concatenate(shingle_sets)
        doc_indices = span_ids(sizes)
        counts = broadcast_counts.value[hashes % COUNTERS]
        frequency_order = np.lexsort((-counts, doc_indices))
        remaining = span_positions(1, sizes)
        mask = likeness.reached(remaining, sizes[doc_indices], remaining) & (
            counts[frequency_order] > 1
        )
        return {
            "doc_id": chunk["doc_id"].take(doc_indices[mask]),
            "size": sizes[doc_indices[mask]],
            "shingle": hashes[frequency_order[mask]].view(np.int64),
            "rest": remaining[mask],
        }

    broadcast_counts = broadcast_model(
        texts.sparkSession, np.ravel(sum_texts(texts, count_shingles))
    )
    return checkpoint(
        map_texts(
            texts,
            explode_prefixes,
            "doc_id bigint, size bigint, shingle bigint, rest bigint",
        )
    )


def _prefix_candidate_groups(
    entries: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Build candidate groups, keyed by each shingle's minimum document id, that cover all cross-component matches.

    In a matching pair, the rarest shared shingle leaves the smaller set enough `rest` to match a set of its own
    size, and the larger set enough to match the smaller.
    """
    remaining, size = F.col("rest"), F.col("size")
    min_size = F.when(
        _spans_multiple_components(),
        F.min(F.when(likeness.reached(remaining, size, size), size)),
    ).alias("smallest")
    shingle_stats = entries.groupBy("shingle").agg(
        min_size, F.min("doc_id").alias("circle"), F.count("*").alias("rows")
    )
    joined = skew_left_join(
        entries,
        checkpoint(shingle_stats.filter("rows > 1")),
        "shingle",
        uses="rows",
        entry_bytes="32",
    )
    candidates = joined.filter(likeness.reached(remaining, size, F.col("smallest")))
    return checkpoint(
        candidates.select("doc_id", "size", "component_id", "circle").distinct()
    )
