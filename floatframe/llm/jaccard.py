"""Exact Jaccard similarity join on word shingles, and near-duplicate clustering built on it.

1. Deduplicate identical shingle sets, using the smallest document id as the representative.
2. Prune documents with too many unshared shingles to match anything. This eliminates most of a corpus.
3. Apply prefix filtering. With shingles sorted by document frequency, matching sets must share one of their rarest
   few. For each of those, a document is assigned to a candidate group (the ``circle`` column), keyed by the smallest
   id that contains the shingle. Near duplicates end up in one or a few candidate groups.
4. Run DivideSkip within each candidate group to find pairs with the required overlap. A group that is too large for
   one task is split into blocks and searched in block pairs (tiles).

Nothing is capped or sampled. The only approximation is that shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from floatframe.llm import arrays
from floatframe.llm.columns import BESIDE_TEXT_BYTES, select_id_and_text
from floatframe.llm.components import connected_components
from floatframe.llm.divide_skip import InvertedIndex
from floatframe.llm.shingles import fingerprint_shingle_sets, count_shared_shingles
from floatframe.operators.skew import LookupTable, repartition_across_cores
from floatframe.workspace import materialize

# Target number of shingles per block, and the minimum number that each document counts as.
BLOCK_SHINGLES, DOCUMENT_SHINGLES = 2**20, 256
MEMBER = ("doc_id", "n_shingles", "shingles")
TILE = ("circle", "block", "other_block")


def _meets_threshold(count: Column, threshold: Fraction) -> Column:
    return (
        count.cast("long") * threshold.denominator
        >= col("n_shingles") * threshold.numerator
    )


def _document_cost() -> Column:
    return greatest(size("shingles"), lit(DOCUMENT_SHINGLES))


def _with_representatives(texts: DataFrame, width: int) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``representative``, the smallest id with the same shingle set.

    A document with an empty set is its own representative.
    """
    shingle_sets = materialize(fingerprint_shingle_sets(texts, width))
    min_id = F.min(when(col("n_shingles") > 0, col("doc_id")))
    duplicates = (
        shingle_sets.groupBy("fingerprint")
        .agg(min_id.alias("first"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    joined = LookupTable(duplicates, ["fingerprint"], counted_in="copies").join(
        shingle_sets, "left", ["doc_id"]
    )
    representative = when(col("doc_id").isNotNull(), coalesce("first", "doc_id"))
    return joined.select("doc_id", "n_shingles", representative.alias("representative"))


def _candidate_sets(
    texts: DataFrame, documents: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return the shingle sets of representatives that share enough shingles with the corpus to possibly match."""
    texts_with_id = texts.filter(col("doc_id").isNotNull())
    shared_counts = count_shared_shingles(
        texts_with_id, width, documents.agg(F.sum("n_shingles")).first()[0] or 0
    )
    candidates = documents.filter("doc_id = representative").join(
        shared_counts, "doc_id"
    )
    candidates = candidates.filter(_meets_threshold(col("n_shared"), threshold)).select(
        "doc_id"
    )
    candidate_texts = LookupTable(
        candidates, ["doc_id"], max_bytes=BESIDE_TEXT_BYTES
    ).join(texts_with_id, "left_semi", ["doc_id"])
    # The variant column distinguishes different texts with the same id.
    shingle_sets = fingerprint_shingle_sets(candidate_texts, width, with_shingles=True)
    return materialize(
        shingle_sets.select(*MEMBER, xxhash64("fingerprint").alias("variant"))
    )


def _assign_candidate_groups(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per document and candidate group, with the shingles it shares with other candidates."""
    postings = shingle_sets.select(
        "doc_id", "n_shingles", "variant", explode("shingles").alias("shingle")
    )
    doc_freqs = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("doc_id").alias("circle")
    )
    shared = LookupTable(
        doc_freqs.filter("holders > 1"), ["shingle"], counted_in="holders"
    ).join(postings, row_id=["doc_id"])

    def collect_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, offsets in _rebatch_by_group(batches, ("doc_id", "variant")):
            shingles, group_ids = rows["shingle"].to_numpy(), rows["circle"].to_numpy()
            # Deduplicate shingles, which repeat when a document has duplicate rows.
            run_offsets = np.union1d(arrays.run_offsets(shingles), offsets)
            first_rows, offsets = rows.take(offsets[:-1]), np.searchsorted(
                run_offsets, offsets
            )
            list_columns = [
                arrays.to_lists(values[run_offsets[:-1]], offsets)
                for values in (shingles, group_ids)
            ]
            yield pa.record_batch(
                [first_rows["doc_id"], first_rows["n_shingles"], *list_columns],
                [*MEMBER, "circles"],
            )

    sorted_postings = shared.repartition("doc_id").sortWithinPartitions(
        "doc_id", "variant", "holders", "shingle"
    )
    shared_sets = sorted_postings.mapInArrow(
        collect_shingles,
        "doc_id long, n_shingles long, shingles array<long>, circles array<long>",
    )
    min_overlap = expr(
        f"(n_shingles * {threshold.numerator} - 1) div {threshold.denominator} + 1"
    )
    group_ids = array_distinct(
        F.slice("circles", 1, (size("shingles") - min_overlap + 1).cast("int"))
    )
    members = shared_sets.filter(_meets_threshold(size("shingles"), threshold)).select(
        *MEMBER, group_ids.alias("circles")
    )
    return materialize(members).select(*MEMBER, explode("circles").alias("circle"))


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: tuple[str, ...]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted rows so that no group spans two batches. Yield each batch with its group offsets."""
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        offsets = arrays.sorted_distinct(
            np.concatenate([arrays.run_offsets(rows[key].to_numpy()) for key in keys])
        )
        if len(offsets) > 2:
            yield rows[: offsets[-2]], offsets[:-1]
        pending = rows[offsets[-2] :] if len(rows) else None
    if pending is not None:
        yield pending, np.array([0, len(pending)])


def _search(tiles: DataFrame, threshold: Fraction, merge: bool) -> DataFrame:
    """Find matching pairs within each tile, skipping pairs with the same ``class``."""

    def search_tile(tile: pa.RecordBatch) -> Iterator[tuple[int, int, float]]:
        ids = tile["doc_id"].to_pylist()
        sizes = tile["n_shingles"].to_numpy()
        index = InvertedIndex(*arrays.from_lists(tile["shingles"]), sizes)
        for left, right, overlap in index.links(
            threshold, tile["class"].to_numpy(), merge
        ):
            yield *sorted([ids[left], ids[right]]), overlap / (
                sizes[left] + sizes[right] - overlap
            )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, offsets in _rebatch_by_group(batches, TILE):
            spans = [
                (start, stop)
                for start, stop in itertools.pairwise(offsets.tolist())
                if stop - start > 1
            ]
            matches = (
                pair for start, stop in spans for pair in search_tile(rows[start:stop])
            )
            while chunk := list(itertools.islice(matches, 2**16)):
                yield pa.record_batch(
                    [pa.array(column) for column in zip(*chunk)],
                    ["doc_id", "other_id", "similarity"],
                )

    sorted_tiles = repartition_across_cores(
        tiles.select(*TILE, *MEMBER, "class"), *TILE
    ).sortWithinPartitions(*TILE, "doc_id")
    return sorted_tiles.mapInArrow(
        search_partition, "doc_id long, other_id long, similarity double"
    )


def _block_id(blocks: str, seed: int = 0) -> Column:
    return pmod(xxhash64("doc_id", "circle", lit(seed)), col(blocks))


def _replicate_to_block_pairs(
    members: DataFrame, own_block: Column, n_partners: Column
) -> DataFrame:
    """Replicate each member to every tile that pairs ``own_block`` with a block in ``[0, n_partners)``."""
    replicated = members.withColumn("own", own_block).withColumn(
        "partner", explode(sequence(lit(0), n_partners - 1))
    )
    return replicated.withColumns(
        {"block": least("own", "partner"), "other_block": greatest("own", "partner")}
    )


def _remaining_block_pairs(members: DataFrame, components: DataFrame) -> DataFrame:
    """Build all block pairs for large candidate groups, except those within a group's largest component so far."""
    doc_components = components.select(col("node").alias("doc_id"), "component")
    members = members.join(doc_components, "doc_id", "left").withColumn(
        "class", coalesce("component", "doc_id")
    )
    component_costs = members.groupBy("circle", "class").agg(
        F.sum(_document_cost()).alias("load")
    )
    block_counts = component_costs.groupBy("circle").agg(
        max_by("class", struct("load", "class")).alias("main"),
        ceil(F.max("load") / BLOCK_SHINGLES).alias("main_blocks"),
        ceil((F.sum("load") - F.max("load")) / BLOCK_SHINGLES).alias("rest_blocks"),
    )
    members = LookupTable(block_counts.filter("rest_blocks > 0"), ["circle"]).join(
        members, row_id=["doc_id"]
    )
    in_main = col("class") == col("main")
    rest_blocks = col("rest_blocks")
    own_block = when(in_main, rest_blocks + _block_id("main_blocks")).otherwise(
        _block_id("rest_blocks")
    )
    return _replicate_to_block_pairs(
        members,
        own_block,
        when(in_main, rest_blocks).otherwise(rest_blocks + col("main_blocks")),
    )


class JaccardJoin:
    """Self-joins (``doc_id``, ``text``) rows whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with A to Z lowercased. A shingle set holds the distinct ``width``-word n-grams
    of the full text, or a single shingle if there are fewer words. Null or blank text has an empty set and never
    matches, and rows with a null id never match either. Rows that share an id are treated as one document with the
    matches of all their texts. The threshold is inclusive. Empty input returns empty results.
    """

    def __init__(self, documents: DataFrame, threshold: float = 0.8, width: int = 5):
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        if not 0 < self._threshold <= 1 or width < 1:
            raise ValueError("threshold must lie in (0, 1] and width must be positive")
        texts = select_id_and_text(documents)
        self._documents = _with_representatives(texts, width)
        members = _assign_candidate_groups(
            _candidate_sets(texts, self._documents, width, self._threshold),
            self._threshold,
        )
        block_counts = members.groupBy("circle").agg(
            ceil(F.sum(_document_cost()) / BLOCK_SHINGLES).alias("blocks")
        )
        large_groups = LookupTable(block_counts.filter("blocks > 1"), ["circle"])
        self._has_large_circles = large_groups.n_rows > 0
        members = large_groups.join(members, "left", ["doc_id"]).fillna({"blocks": 1})
        self._members = members.withColumn("class", col("doc_id"))

    def membership(self) -> DataFrame:
        """Return each input row's ``doc_id``, ``n_shingles`` and ``representative`` (smallest id with the same set)."""
        return self._documents

    def pairs(self) -> DataFrame:
        """Return all matching pairs of representatives as ``doc_id``, the larger ``other_id`` and ``similarity``.

        The output is quadratic in the size of a near-duplicate cluster. ``groups`` avoids enumerating all pairs.
        """
        tiles = _replicate_to_block_pairs(
            self._members, _block_id("blocks"), col("blocks")
        )
        return (
            _search(tiles, self._threshold, merge=False)
            .filter("doc_id != other_id")
            .distinct()
        )

    def groups(self) -> DataFrame:
        """Return each input row's ``doc_id``, ``n_shingles`` and ``component_id`` (smallest id in its component).

        Documents that are already connected are not compared. A large candidate group is first hash-partitioned into
        blocks with two different seeds, which connects most of a large near-duplicate cluster in linear time. Only
        members still outside the group's largest component are then compared against all blocks.
        """
        in_large_group = col("blocks") > 1
        seeds = when(in_large_group, array(lit(0), lit(1))).otherwise(array(lit(0)))
        block = when(col("other_block") == 0, _block_id("blocks", 0)).otherwise(
            _block_id("blocks", 1)
        )
        tiles = self._members.withColumn("other_block", explode(seeds)).withColumn(
            "block", block
        )
        edges = _search(tiles, self._threshold, merge=True).drop("similarity")
        components = connected_components(
            edges.union(self._documents.select("doc_id", "representative"))
        )
        if self._has_large_circles:
            edges = _search(
                _remaining_block_pairs(
                    self._members.filter(in_large_group), components
                ),
                self._threshold,
                merge=True,
            )
            components = connected_components(
                edges.drop("similarity").union(components)
            )
        labelled = self._documents.join(
            components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        return labelled.select(
            "doc_id",
            "n_shingles",
            coalesce("component", "doc_id").alias("component_id"),
        )


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate cluster, breaking ties by text.

    Rows are returned unchanged. All rows with a null id are kept.
    """
    groups = (
        JaccardJoin(documents, threshold, width)
        .groups()
        .filter(col("doc_id").isNotNull())
    )
    is_canonical = F.min("component_id") == col("doc_id")
    id_stats = groups.groupBy("doc_id").agg(
        is_canonical.alias("stays"), F.count("*").alias("n")
    )
    duplicate_ids = LookupTable(
        id_stats.filter("NOT stays OR n > 1"), ["doc_id"], "n", BESIDE_TEXT_BYTES
    )
    rows = documents.select(col("doc_id").cast("long"), struct("*").alias("row"))
    deduplicated = duplicate_ids.join(rows, "left_anti", ["row.text"]).select("row")
    if duplicate_ids.table.filter("stays").count():
        tied_rows = (
            duplicate_ids.join(rows, row_id=["row.text"])
            .filter("stays")
            .groupBy("doc_id")
        )
        deduplicated = deduplicated.union(
            tied_rows.agg(min_by("row", struct("row.text")).alias("row")).select("row")
        )
    return deduplicated.select("row.*")
