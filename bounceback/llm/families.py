"""Deduplicate a bounded training sample so that each near-duplicate cluster counts once.

Only each text's MinHash signature is collected, so driver memory is independent of text length.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bounceback.llm.arrays import to_list_array, mix64, counts_to_offsets
from bounceback.llm.components import local_components
from bounceback.llm.jaccard import NEAR_DUPLICATE_SIMILARITY
from bounceback.llm.texts import map_texts

_HASHES, _BANDS = 128, 32

# Signatures only estimate the Jaccard similarity of the shingle sets, so this threshold is set well
# below that of ``NEAR_DUPLICATE_SIMILARITY``.
_MIN_SIGNATURE_AGREEMENT = 2 / 3


def drop_near_duplicates_per_label(sample: DataFrame, label: str) -> DataFrame:
    """Deduplicate rows with the same ``label`` and near-identical ``text``, keeping the lowest ``key``."""
    signature = map_texts(_minhash_signatures, "text", "array<int>").alias("signature")
    table = sample.select("key", label, signature).toArrow().sort_by("key")
    signatures = (
        table["signature"].combine_chunks().flatten().to_numpy().reshape(-1, _HASHES)
    )
    duplicate_indices = _find_duplicate_rows(signatures, table[label].to_numpy())
    if not len(duplicate_indices):
        return sample
    duplicates_df = sample.sparkSession.createDataFrame(
        table.select(["key", label]).take(duplicate_indices)
    )
    return sample.join(F.broadcast(duplicates_df), ["key", label], "anti")


def _minhash_signatures(texts: pa.Array) -> pa.Array:
    shingles, sizes = NEAR_DUPLICATE_SIMILARITY.sets(texts)
    shingles = shingles.astype(np.int32)
    starts = counts_to_offsets(sizes)[:-1][sizes > 0]
    multipliers = mix64(np.arange(1, _HASHES + 1, dtype=np.uint64)).astype(np.int32) | 1
    signatures = np.zeros((len(texts), _HASHES), np.int32)
    for hash_idx, multiplier in enumerate(multipliers):
        signatures[sizes > 0, hash_idx] = np.minimum.reduceat(
            shingles * multiplier, starts
        )
    return to_list_array(signatures.ravel(), np.full(len(texts), _HASHES))


def _find_duplicate_rows(signatures: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the indices of rows in the same connected component as an earlier row.

    In each LSH band, a row is compared only with the first row in its bucket.
    """
    edges = []
    for band in np.hsplit(signatures, _BANDS):
        keys = np.column_stack([labels, band])
        _, first_indices, bucket = np.unique(
            keys, axis=0, return_index=True, return_inverse=True
        )
        representative = first_indices[bucket.ravel()]
        candidates = np.flatnonzero(representative < np.arange(len(representative)))
        agreement = (
            signatures[candidates] == signatures[representative[candidates]]
        ).mean(axis=1)
        candidates = candidates[agreement >= _MIN_SIGNATURE_AGREEMENT]
        edges.append([candidates, representative[candidates]])
    return local_components(*np.hstack(edges))[0]
