"""Near-duplicate detection using SimHash fingerprints.

Text is lowercased (A-Z only) and split on ASCII whitespace. Each window of `shingle` words is joined with spaces and
hashed with XXH64 (seed 42); shorter texts form a single shingle. A fingerprint bit is set if it is set in more than
half of the hashes, so ties resolve to 0. Null and blank texts have fingerprint zero and are matched like any other.

Two fingerprints are linked if their Hamming distance is at most `max_distance`, and each connected component forms a
group. Fingerprints are deduplicated before the search, so exact duplicates do not add to its cost.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.llm.batches import map_last_column
from farehouse.llm.bk_trees import DEFAULT_TREE_SIZE, link_fingerprints
from farehouse.llm.components import connected_components
from farehouse.llm.documents import select_keyed_texts, row_key, exclude_by_row_key
from farehouse.llm.spreading import MaterializedLookup, broadcast_if_small
from farehouse.sources.scratch import materialize, materialize_and_measure

HASH_SEED = 42
_HASH_BATCH_SIZE = 65_535


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle: int = 3,
    max_distance: int = 3,
    tree_size: int = DEFAULT_TREE_SIZE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` (a signed long) and `component_id` (the smallest id in its group).

    Duplicate rows are preserved. `component_id` is null only if every id in the group is null. Other columns are
    ignored, and empty input produces empty output. `tree_size` sets the work unit size and does not affect the result.
    """
    groups_df = _with_group_representatives(
        docs, shingle, max_distance, tree_size, id_col, text_col
    )
    return groups_df.select(
        "doc.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle: int = 3,
    max_distance: int = 3,
    tree_size: int = DEFAULT_TREE_SIZE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each group, with all its columns. If it is duplicated, keep one copy."""
    groups_df = _with_group_representatives(
        docs, shingle, max_distance, tree_size, id_col, text_col
    )
    duplicate_keys, metrics = materialize_and_measure(
        groups_df.groupBy("doc", F.expr("doc = leader").alias("leads"))
        .count()
        .filter("count > 1 OR NOT leads"),
        repeated_leaders=F.count(F.when(F.col("leads"), 1)),
    )
    unique_docs = exclude_by_row_key(docs, duplicate_keys, id_col, text_col)
    if not metrics["repeated_leaders"]:
        return unique_docs
    deduplicated_representatives = (
        docs.select(
            row_key(docs, id_col, text_col).alias("doc"), F.struct("*").alias("row")
        )
        .join(broadcast_if_small(duplicate_keys.filter("leads")), "doc", "left_semi")
        .dropDuplicates(["doc"])
    )
    return unique_docs.union(deduplicated_representatives.select("row.*"))


def compute_simhash(text: bytes, shingle: int) -> int:
    """Return the SimHash of UTF-8 text as a signed 64-bit integer."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(islice(words, offset, None) for offset in range(min(shingle, len(words))))
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _with_group_representatives(
    docs: DataFrame,
    shingle: int,
    max_distance: int,
    tree_size: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return each row's key (`doc`), `fingerprint` and group representative (`leader`: smallest key, null ids last)."""
    if shingle < 1:
        raise ValueError("shingle must be at least 1")

    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        return [
            [
                compute_simhash(text, shingle)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
        ]

    doc_fingerprints = materialize(
        map_last_column(
            select_keyed_texts(docs, id_col, text_col),
            compute_fingerprints,
            "fingerprint long",
        )
    )
    sort_key = F.struct(F.col("doc.doc_id").isNull().alias("lacks_id"), "doc")
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("copies")
        )
    )

    component_labels = connected_components(
        link_fingerprints(distinct_fingerprints, max_distance, tree_size)
    ).toDF("fingerprint", "label")
    matched_fingerprints = materialize(
        distinct_fingerprints.join(component_labels, "fingerprint", "left")
        .filter("copies > 1 OR label IS NOT NULL")
        .select(
            "fingerprint", "first", F.coalesce("label", "fingerprint").alias("label")
        )
    )
    representative_by_label = MaterializedLookup(
        matched_fingerprints.groupBy("label").agg(F.min("first")["doc"].alias("leader"))
    )
    representative_by_fingerprint = MaterializedLookup(
        representative_by_label.added_to(
            matched_fingerprints, "label", spread_by="fingerprint"
        ).select("fingerprint", "leader")
    )
    joined_df = representative_by_fingerprint.added_to(
        doc_fingerprints, "fingerprint", spread_by="doc"
    )
    return joined_df.withColumn("leader", F.coalesce("leader", "doc"))
