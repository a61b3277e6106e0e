"""Process text batches as flat byte, letter or word arrays, avoiding a Python object per word."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bounceback.functions.columns import ColumnOrName, column
from bounceback.llm.arrays import (
    HASH_MULTIPLIER,
    bounded_slices,
    mix64,
    counts_to_offsets,
    counts_to_row_indices,
    concat_ranges,
    row_sums,
)

# Intermediate arrays are tens of times larger than the text, so batches are processed in chunks.
CHUNK_BYTES = 2 << 20

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

SPACE = ord(" ")


def byte_class(members: Iterable[int]) -> bytes:
    """Build a lookup table of the given bytes for ``in_byte_class``."""
    members = set(members)
    return bytes(byte in members for byte in range(256))


def in_byte_class(data: np.ndarray, table: bytes) -> np.ndarray:
    """Return a mask of the bytes that belong to a ``byte_class``."""
    return np.frombuffer(data.tobytes().translate(table), bool)


NON_WHITESPACE_BYTES = byte_class(set(range(256)) - set(b" \t\n\v\f\r"))


def sanitize_text(text: ColumnOrName) -> Column:
    """Convert nulls to empty strings and replace invalid UTF-8 sequences."""
    return F.make_valid_utf8(F.coalesce(column(text).cast("string"), F.lit("")))


def iter_text_chunks(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive chunks of whole texts, up to ``max_bytes`` unless a single text is longer."""
    for row_slice in bounded_slices(pc.binary_length(texts).to_numpy() + 1, max_bytes):
        yield texts[row_slice].cast(pa.string())


def map_texts(
    function: Callable[[pa.Array], pa.Array],
    text: ColumnOrName,
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``function`` to chunks of sanitized text as an Arrow UDF, returning one value per text."""
    _limit_arrow_batch_bytes(SparkSession.active())

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(function, _rechunk_batches(batches, chunk_bytes))

    return F.arrow_udf(apply, return_type)(sanitize_text(text))


def map_text_partitions(
    function: Callable[[Iterator[pa.Array]], Iterator[pa.RecordBatch]],
    documents: DataFrame,
    schema: str,
) -> DataFrame:
    """Apply ``function`` to each partition's chunks of sanitized text and return its output rows."""
    _limit_arrow_batch_bytes(documents.sparkSession)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return function(_rechunk_batches(batch.column(0) for batch in batches))

    return documents.select(sanitize_text("text")).mapInArrow(apply, schema)


def _limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already set, as a task holds several off-heap batch copies."""
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, str(CHUNK_BYTES))


def _rechunk_batches(
    batches: Iterable[pa.Array], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Regroup a partition's texts into full-size chunks, regardless of batch boundaries."""
    remainder = []
    for texts in filter(len, batches):
        *full_chunks, last_chunk = iter_text_chunks(
            pa.concat_arrays([*remainder, texts.cast(pa.string())]), max_bytes
        )
        yield from full_chunks
        remainder = [last_chunk]
    yield from remainder
    # Workers are reused across tasks, and Arrow would otherwise retain each one's peak memory.
    pa.default_memory_pool().release_unused()


def to_raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of a string or binary array."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_raw_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build an Arrow array from data bytes and offsets. Inverse of ``to_raw_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def with_trailing_space(texts: pa.Array) -> pa.Array:
    """Append a space to each text so that words never span text boundaries."""
    return pc.binary_join_element_wise(texts, "", " ")


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the Unicode code points of all texts, and the offset of each text."""
    utf32_bytes = to_raw_bytes(texts)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), counts_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def is_letter(code_points: np.ndarray) -> np.ndarray:
    """Return a mask of the code points that are letters in any script."""
    letter_mask = (code_points | 32) - ord("a") < 26
    non_ascii = np.flatnonzero(code_points > 127)
    letter_mask[non_ascii] = np.strings.isalpha(code_points[non_ascii].view("<U1"))
    return letter_mask


def letter_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return code points and offsets of the lowercased letter runs, each followed by one space."""
    code_points, offsets = to_code_points(with_trailing_space(pc.utf8_lower(texts)))
    letter_mask = is_letter(code_points)
    keep_mask = letter_mask | np.roll(letter_mask, 1)
    return np.where(letter_mask, code_points, SPACE)[keep_mask], counts_to_offsets(
        row_sums(keep_mask, offsets)
    )


@dataclass(frozen=True)
class Words:
    """The words of a text batch, as byte ranges in ``data``. ``offsets`` groups them by text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes = NON_WHITESPACE_BYTES) -> "Words":
        """Split texts into maximal runs of ``word_bytes``, a ``byte_class`` that must exclude space."""
        data, text_offsets = to_raw_bytes(with_trailing_space(texts))
        boundaries = np.flatnonzero(
            np.diff(in_byte_class(data, word_bytes), prepend=False)
        )
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return counts_to_row_indices(self.counts)

    def strings(self) -> pa.Array:
        """Return all words as a single Arrow string array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        words_and_gaps = from_raw_bytes(self.data, boundaries, pa.string())
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte blocks."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_blocks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining = (ends - starts).view(np.uint64)
            return mix64(
                (uint64_windows[starts] << (64 - 8 * np.minimum(remaining, 8)))
                + remaining * HASH_MULTIPLIER
            )

        hashes = hash_blocks(self.starts, self.ends)
        long_words = np.flatnonzero(self.ends - self.starts > 8)
        starts = self.starts[long_words]
        ends = self.ends[long_words]
        n_tail_blocks = (ends - starts - 1) // 8
        tail_hashes = hash_blocks(
            np.repeat(starts, n_tail_blocks) + 8 * concat_ranges(1, n_tail_blocks),
            np.repeat(ends, n_tail_blocks),
        )
        hashes[long_words] += row_sums(tail_hashes, counts_to_offsets(n_tail_blocks))
        return hashes
