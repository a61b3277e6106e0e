"""Normalize leetspeak, letter spacing and repeated characters with a noisy channel model.

The input is represented as a lattice: each character can be kept, deleted or replaced by a letter
it resembles, each at a cost. The Viterbi algorithm finds the path that minimizes the sum of these
channel costs and the character language model costs. Each distinct *unit* in a batch (a word, or a
run of single characters such as ``w o r d``) is decoded only once.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.functions.columns import ColumnOrName
from bounceback.llm.arrays import (
    HASH_MULTIPLIER,
    to_list_array,
    bounded_slices,
    mix64,
    counts_to_offsets,
    is_run_start,
    counts_to_row_indices,
    concat_ranges,
    row_sums,
    top_bits,
)
from bounceback.llm.texts import (
    SPACE,
    Words,
    iter_text_chunks,
    to_code_points,
    from_raw_bytes,
    is_letter,
    letter_code_points,
    map_texts,
    map_text_partitions,
)

# Maps each leetspeak character to the letters it can represent.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "(": "c",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
}

# Channel model costs, as negative log probabilities.
_LOOKALIKE_COST = 2.0
_FILLER_COST = 1.5
_SPACING_COST = 0.2
_SPACED_BREAK_COST = 2.0
_REPEAT_COST = 0.3
_DOUBLING_COST = 6.0
_UNUSUAL_LITERAL_COST = 3.0

# Language model context length (letters within a word) and the weight given to each longer context.
_CONTEXT_LENGTH = 4
_INTERPOLATION_WEIGHT = 0.85
_CODE_BITS = 16

# Special symbols: word boundary, epsilon (no character) and the wildcard used for context totals.
BREAK, NOTHING, _ANY = 0, 1, 2

# Decoding limits, in characters. Longer units are split into segments, which are decoded in batches.
_MAX_SEGMENT_LENGTH = 96
_CHARS_PER_BATCH = 1 << 15


class Lattice(NamedTuple):
    """Candidate ``symbols`` and ``costs`` per input character. An infinite cost disables an arc.

    The first candidate is the literal character, or ``BREAK`` if it is not a letter.
    """

    symbols: np.ndarray
    costs: np.ndarray


class RestoredTexts(NamedTuple):
    """Dictionary-encoded texts: ``indices`` into the restored ``units``, split by text ``offsets``."""

    units: pa.Array
    indices: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Deobfuscator:
    """A character language model backed by a fixed-size table of hashed n-gram counts."""

    counts: Broadcast

    @classmethod
    def fit(cls, documents: DataFrame, bits: int = 21) -> "Deobfuscator":
        """Count the character n-grams of every word in the corpus into ``2 ** bits`` hash buckets."""
        bucket_counts = (
            map_text_partitions(
                partial(_count_ngrams, bits), documents, "cell bigint, count bigint"
            )
            .groupBy("cell")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        counts = np.zeros(1 << bits, np.float32)
        counts[bucket_counts["cell"].to_numpy()] = bucket_counts["count"].to_numpy()
        return cls(documents.sparkSession.sparkContext.broadcast(counts))

    def restored_text(self, text: ColumnOrName = "text") -> Column:
        """Return the most likely decoding of the text, lowercased, with single spaces between units."""

        def restore_and_join(texts: pa.Array) -> pa.Array:
            units, indices, offsets = self.restore(texts)
            return pc.binary_join(
                to_list_array(units.take(indices), np.diff(offsets)), " "
            )

        return map_texts(restore_and_join, text, "string")

    def restore(self, texts: pa.Array) -> RestoredTexts:
        """Decode a batch of texts, skipping the search for units whose lattice has a single path."""
        units = _split_units(texts)
        encoded = units.strings().dictionary_encode()
        lowercased = pc.utf8_lower(encoded.dictionary)
        codes, offsets = to_code_points(lowercased)
        is_ambiguous = row_sums(_Roles.of(codes, offsets).has_choice, offsets) > 0
        decoded_chunks = map(
            self._decode,
            iter_text_chunks(lowercased.filter(is_ambiguous), _CHARS_PER_BATCH),
        )
        decoded = pa.chunked_array(decoded_chunks, pa.string()).combine_chunks()
        restored = pc.replace_with_mask(lowercased, pa.array(is_ambiguous), decoded)
        return RestoredTexts(restored, encoded.indices.to_numpy(), units.offsets)

    def best_arcs(self, lattice: Lattice, offsets: np.ndarray) -> np.ndarray:
        """Return the arc index of each character on its unit's lowest-cost path."""
        starts = np.flatnonzero(
            concat_ranges(0, np.diff(offsets)) % _MAX_SEGMENT_LENGTH == 0
        )
        ends = np.append(starts[1:], offsets[-1])[: len(starts)]
        arcs = np.zeros(offsets[-1], np.int64)
        for batch in bounded_slices(ends - starts, _CHARS_PER_BATCH):
            self._viterbi(lattice, starts[batch], ends[batch], arcs)
        return arcs

    def surprise(self, history: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """Return the negative log probability of each symbol given its ``history``."""
        counts = self.counts.value
        probability = np.full(len(symbol), 1e-3)
        for context in _iter_context_hashes(history):
            total = counts[_cell(counts, context, np.uint64(_ANY))]
            frequency = np.minimum(
                counts[_cell(counts, context, symbol)] / np.maximum(total, 1), 1
            )
            probability += (
                _INTERPOLATION_WEIGHT * (total > 0) * (frequency - probability)
            )
        is_epsilon = (symbol == NOTHING) | ((symbol == BREAK) & (history == 0))
        return np.where(is_epsilon, 0.0, -np.log(probability))

    def _decode(self, units: pa.Array) -> pa.Array:
        codes, offsets = to_code_points(units)
        lattice = build_lattice(codes, offsets)
        arcs = self.best_arcs(lattice, offsets)
        decoded = np.where(
            arcs == 0, codes, lattice.symbols[np.arange(len(arcs)), arcs]
        )
        return _decode_code_points(
            decoded[decoded != NOTHING], row_sums(decoded != NOTHING, offsets)
        )

    def _viterbi(
        self, lattice: Lattice, starts: np.ndarray, ends: np.ndarray, arcs: np.ndarray
    ) -> None:
        """Decode all segments in lockstep into ``arcs``, keeping the best path per segment and history."""
        position, end = starts, ends
        history = np.zeros(len(starts), np.uint64)
        cost = np.zeros(len(starts))
        active, backpointers = np.arange(len(starts)), []
        while len(active):
            parent, arc = np.nonzero(np.isfinite(lattice.costs[position[active]]))
            parent = active[parent]
            position = position[parent]
            end = end[parent]
            history = history[parent]
            symbol = lattice.symbols[position, arc].astype(np.uint64)
            cost = (
                cost[parent]
                + lattice.costs[position, arc]
                + self.surprise(history, symbol)
            )
            position = position + 1
            history = advance(history, symbol)
            done = position == end
            cost[done] += self.surprise(
                history[done], np.full(done.sum(), BREAK, np.uint64)
            )
            history[done] = 0
            best = _best_path_per_state(
                cost, history * HASH_MULTIPLIER + mix64(position.view(np.uint64))
            )
            position = position[best]
            end = end[best]
            history = history[best]
            cost = cost[best]
            backpointers.append(
                (position - 1, arc[best], parent[best], np.flatnonzero(position == end))
            )
            active = np.flatnonzero(position < end)
        for position, arc, parent, finished in reversed(backpointers):
            active = np.append(active, finished)
            arcs[position[active]] = arc[active]
            active = parent[active]


def advance(history: np.ndarray, symbol: np.ndarray) -> np.ndarray:
    """Append a symbol to the history, which packs the current word's last letters into an integer."""
    extended = (history << _CODE_BITS) ^ symbol
    return np.where(symbol == NOTHING, history, np.where(symbol == BREAK, 0, extended))


def build_lattice(codes: np.ndarray, offsets: np.ndarray) -> Lattice:
    """Build the candidate symbols and costs for each character of the given lowercase units."""
    roles = _Roles.of(codes, offsets)
    letters = _LOOKALIKE_TABLE[np.minimum(codes, len(_LOOKALIKE_TABLE) - 1)]
    literal = np.where(roles.is_letter, codes, BREAK)
    is_space = codes == SPACE
    is_punctuation = ~roles.is_inner & np.isin(codes, list(b"!(*|"))
    is_unusual = (roles.is_filler | roles.is_lookalike) & ~is_space & ~is_punctuation
    repeated = np.where(roles.is_repeat, codes, BREAK)
    in_long_run = np.any(
        [np.roll(repeated, shift) == codes for shift in (-2, -1, 1, 2)], axis=0
    )
    literal_cost = _UNUSUAL_LITERAL_COST * is_unusual + _SPACED_BREAK_COST * is_space
    deletion_cost = np.select(
        [is_space, roles.is_repeat & in_long_run, roles.is_filler, roles.is_repeat],
        [_SPACING_COST, _REPEAT_COST, _FILLER_COST, _DOUBLING_COST],
        np.inf,
    )
    substitution_cost = _LOOKALIKE_COST + _UNUSUAL_LITERAL_COST * is_punctuation
    substitution_cost = np.where(
        roles.is_lookalike[:, None] & (letters > 0), substitution_cost[:, None], np.inf
    )
    return Lattice(
        np.column_stack([literal, np.full_like(codes, NOTHING), letters]),
        np.column_stack([literal_cost, deletion_cost, substitution_cost]).astype(
            np.float32
        ),
    )


def _build_lookalike_table() -> np.ndarray:
    table = np.zeros((128, max(map(len, LOOKALIKES.values()))), np.uint32)
    for character, letters in LOOKALIKES.items():
        table[ord(character), : len(letters)] = list(map(ord, letters))
    return table


_LOOKALIKE_TABLE = _build_lookalike_table()


class _Roles(NamedTuple):
    """Boolean masks for the possible roles of each character. Units with no letters are left unchanged."""

    is_letter: np.ndarray
    is_inner: np.ndarray
    is_lookalike: np.ndarray
    is_filler: np.ndarray
    is_repeat: np.ndarray

    @classmethod
    def of(cls, codes: np.ndarray, offsets: np.ndarray) -> "_Roles":
        lengths = np.diff(offsets)
        is_alpha = is_letter(codes)
        in_word = np.repeat(row_sums(is_alpha, offsets) > 0, lengths)
        is_word_char = (
            is_alpha
            | (codes - ord("0") < 10)
            | (codes == ord("$"))
            | (codes == ord("@"))
        )
        prefix_counts = counts_to_offsets(is_word_char)
        follows_word_char = prefix_counts[:-1] > np.repeat(
            prefix_counts[offsets[:-1]], lengths
        )
        is_inner = (
            in_word
            & follows_word_char
            & (prefix_counts[1:] < np.repeat(prefix_counts[offsets[1:]], lengths))
        )
        is_lookalike = in_word & (_LOOKALIKE_TABLE[:, 0].take(codes, mode="clip") > 0)
        has_adjacent_letter = np.roll(is_alpha, 1) | np.roll(is_alpha, -1)
        is_lookalike &= (is_inner & has_adjacent_letter) | (codes != ord("*"))
        is_filler = is_inner & ~is_word_char
        is_repeat = (
            in_word
            & (is_word_char | is_inner)
            & ~is_run_start(codes, counts_to_row_indices(lengths))
        )
        is_repeat |= is_word_char & np.roll(is_filler, 1) & (np.roll(codes, 2) == codes)
        return cls(is_alpha, is_inner, is_lookalike, is_filler, is_repeat)

    @property
    def has_choice(self) -> np.ndarray:
        return self.is_lookalike | self.is_filler | self.is_repeat


def _split_units(texts: pa.Array) -> Words:
    """Split texts into words, merging runs of three or more single characters separated by one space."""
    words = Words.of(texts)
    first_bytes = words.data[words.starts]
    is_single_char = words.ends - words.starts == 1 + (first_bytes >= 0xC0) + (
        first_bytes >= 0xE0
    )
    continues_run = (
        is_single_char
        & np.roll(is_single_char, 1)
        & (words.starts - np.roll(words.ends, 1) == 1)
    )
    continues_run &= words.data[words.starts - 1] == SPACE
    continues_run[words.offsets[:-1][words.counts > 0]] = False
    continues_run &= np.roll(continues_run, 1) | np.roll(continues_run, -1)
    return replace(
        words,
        starts=words.starts[~continues_run],
        ends=words.ends[~np.roll(continues_run, -1)],
        offsets=counts_to_offsets(row_sums(~continues_run, words.offsets)),
    )


def _iter_context_hashes(history: np.ndarray) -> Iterator[np.ndarray]:
    """Yield context hashes for increasingly long suffixes of the history, starting with the empty one."""
    for length in range(_CONTEXT_LENGTH + 1):
        yield mix64(
            (history & ((1 << _CODE_BITS * length) - 1)) * HASH_MULTIPLIER
            + np.uint64(length + 1)
        )


def _cell(table: np.ndarray, context: np.ndarray, symbol: np.ndarray) -> np.ndarray:
    return top_bits((context ^ symbol) * HASH_MULTIPLIER, len(table).bit_length() - 1)


def _count_ngrams(bits: int, partition: Iterator[pa.Array]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << bits, np.int64)
    for texts in partition:
        words, word_counts = Words.of(texts).strings().value_counts().flatten()
        codes, offsets = letter_code_points(words)
        symbols = np.where(codes == SPACE, BREAK, codes).astype(np.uint64)
        weights = np.repeat(word_counts.to_numpy(), np.diff(offsets))
        history = np.zeros_like(symbols)
        for lag in range(_CONTEXT_LENGTH, 0, -1):
            history = advance(history, np.roll(symbols, lag))
        for context in _iter_context_hashes(history):
            np.add.at(counts, _cell(counts, context, symbols), weights)
            np.add.at(counts, _cell(counts, context, np.uint64(_ANY)), weights)
    buckets = np.flatnonzero(counts)
    yield pa.record_batch({"cell": buckets, "count": counts[buckets]})


def _best_path_per_state(cost: np.ndarray, state: np.ndarray) -> np.ndarray:
    """Return the sorted indices of the lowest-cost path to each state, taking the first on a tie."""
    unique_states, state = np.unique(state, return_inverse=True)
    min_cost = np.full(len(unique_states), np.inf)
    first_idx = np.full(len(unique_states), len(cost))
    np.minimum.at(min_cost, state, cost)
    best_paths = np.flatnonzero(cost == min_cost[state])
    np.minimum.at(first_idx, state[best_paths], best_paths)
    return np.sort(first_idx)


def _decode_code_points(codes: np.ndarray, lengths: np.ndarray) -> pa.Array:
    data = codes.astype("<u4").tobytes().decode("utf-32-le").encode()
    byte_widths = 1 + np.searchsorted([0x80, 0x800, 0x10000], codes, "right")
    offsets = counts_to_offsets(byte_widths)[counts_to_offsets(lengths)]
    return from_raw_bytes(np.frombuffer(data, np.uint8), offsets, pa.string())
