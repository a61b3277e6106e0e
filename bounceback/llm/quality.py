"""A weakly supervised text quality classifier that needs no manual labels.

1. Overlapping heuristic *labelling functions* each vote good or bad on a text, or abstain.
2. Spark counts the vote patterns across all documents. Expectation-maximisation then estimates
   each function's accuracy from their agreement (Dawid and Skene, 1979).
3. The resulting probabilities are soft labels for a logistic regression over hashed words and word
   shapes. It scores without the labelling functions, so it also covers texts on which they abstain.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.functions.columns import ColumnOrName
from bounceback.llm.arrays import (
    HASH_MULTIPLIER,
    to_list_array,
    to_struct_array,
    bounded_slices,
    mix64,
    is_run_start,
    row_sums,
    top_bits,
)
from bounceback.llm.learning import (
    draw,
    fit_logistic,
    join_sampled_rows,
    sigmoid,
    deduplicate_and_repartition,
)
from bounceback.llm.texts import (
    Words,
    byte_class,
    in_byte_class,
    map_texts,
    sanitize_text,
)
from bounceback.sources.tables import collect_bounded

BAD, ABSTAIN, GOOD = 0, 1, 2
THRESHOLD = 0.5

_MAX_VOTE_PATTERNS = 3**12
_EM_STEPS = 200

# Each class gets this share of the rows as pseudo-counts, with the votes of a reasonable labelling
# function. This anchors the classes to the meaning of the votes, even in a corpus with no bad text.
_ANCHOR_SHARE = 0.005
_ANCHOR_VOTE_PROBS = np.array([[0.45, 0.2, 0.35], [0.01, 0.14, 0.85]])

_FEATURE_BITS = 9
_TEXT_BATCH_SIZE = 4096
_L2_PENALTY = 0.05

# Non-ASCII bytes are treated as lowercase letters.
_LOWERCASE_BYTES = byte_class([*string.ascii_lowercase.encode(), *range(128, 256)])
_UPPERCASE_BYTES = byte_class(string.ascii_uppercase.encode())
_DIGIT_BYTES = byte_class(string.digits.encode())
_SYMBOL_BYTES = byte_class(b"!#$%&*+<=>@[\\]^_`{|}~")


class LabellingFunction(NamedTuple):
    """A pair of SQL predicates over ``TEXT_METRICS``. The function abstains if neither is true."""

    name: str
    bad: str
    good: str

    def vote(self) -> Column:
        """Return a column that evaluates to ``BAD``, ``ABSTAIN`` or ``GOOD``."""
        return (
            F.when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


# Word count and mean word length in bytes, followed by byte-level and word-level ratios.
TEXT_METRICS = """
    words word_length symbols capitals plain_words short_words full_stops top_word different_words
    different_pairs
""".split()

# Ratios are unreliable for short texts, so several functions need a minimum length to vote BAD.
LABELLING_FUNCTIONS = (
    LabellingFunction("length", "words < 2", "words >= 5"),
    LabellingFunction(
        "vocabulary", "words >= 10 and different_words < 0.15", "different_words > 0.25"
    ),
    LabellingFunction(
        "sentences", "words >= 80 and full_stops < 0.005", "full_stops > 0.02"
    ),
    LabellingFunction(
        "word_length",
        "word_length not between 2.5 and 12",
        "word_length between 3.5 and 9",
    ),
    LabellingFunction("symbols", "symbols > 0.08", "symbols < 0.02"),
    LabellingFunction("capitals", "capitals > 0.4", "capitals < 0.15"),
    LabellingFunction("plain_words", "plain_words < 0.6", "plain_words > 0.75"),
    LabellingFunction(
        "function_words", "words >= 40 and short_words < 0.06", "short_words > 0.12"
    ),
    LabellingFunction("top_word", "words >= 15 and top_word > 0.3", "top_word < 0.2"),
    LabellingFunction("repetition", "different_pairs < 0.4", "different_pairs > 0.6"),
)


class LabelModel(NamedTuple):
    """The class ``prior`` (bad, good) and vote probabilities by labelling function, class, vote."""

    prior: np.ndarray
    vote_rates: np.ndarray

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit by expectation-maximisation on vote ``patterns`` weighted by their ``counts``."""
        frequencies = counts / max(counts.sum(), 1)
        one_hot_votes = np.eye(3)[patterns]
        model = cls(
            np.full(2, 0.5), np.tile(_ANCHOR_VOTE_PROBS, (patterns.shape[1], 1, 1))
        )
        for _ in range(_EM_STEPS):
            p_good = model.posterior(patterns)
            class_weights = np.column_stack([1 - p_good, p_good]) * frequencies[:, None]
            class_totals = class_weights.sum(axis=0) + _ANCHOR_SHARE
            vote_totals = (
                np.einsum("pc,plv->lcv", class_weights, one_hot_votes)
                + _ANCHOR_SHARE * _ANCHOR_VOTE_PROBS
            )
            model = cls(
                class_totals / class_totals.sum(), vote_totals / class_totals[:, None]
            )
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a text is good for each row of votes."""
        log_ratios = np.log(self.vote_rates[:, 1] / self.vote_rates[:, 0])
        total_log_ratio = log_ratios[np.arange(votes.shape[1]), votes].sum(axis=1)
        return sigmoid(total_log_ratio + np.log(self.prior[1] / self.prior[0]))

    def accuracies(self) -> np.ndarray:
        """Return the estimated accuracy of each labelling function, excluding abstentions."""
        joint = self.vote_rates * self.prior[:, None]
        return (joint[:, 0, BAD] + joint[:, 1, GOOD]) / (
            1 - joint[:, :, ABSTAIN].sum(axis=1)
        )


@dataclass(frozen=True)
class QualityModel:
    """The estimated accuracy of each labelling function and the classifier's feature weights."""

    accuracies: dict[str, float]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        documents_df: DataFrame,
        labelling_fns: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
        max_samples: int = 10_000,
    ) -> "QualityModel":
        """Fit the label model on all documents and the classifier on at most ``max_samples``."""
        patterns = (
            _apply_labelling_functions(documents_df.select("text"), labelling_fns)
            .groupBy("votes")
            .count()
        )
        patterns = collect_bounded(patterns, _MAX_VOTE_PATTERNS, "patterns of votes")
        votes = _to_matrix(patterns["votes"], len(labelling_fns))
        label_model = LabelModel.fit(votes, patterns["count"].to_numpy())

        sampled_ids = draw(documents_df.select("doc_id"), max_samples)
        texts_df = join_sampled_rows(
            documents_df.select("doc_id", "text"), sampled_ids, "doc_id"
        )
        sample_df = deduplicate_and_repartition(
            texts_df.select(sanitize_text("text").alias("text"))
        )
        features_df = _apply_labelling_functions(sample_df, labelling_fns).select(
            F.xxhash64("text").alias("draw"),
            "votes",
            map_texts(_extract_feature_lists, "text", "array<float>").alias("features"),
        )
        train_table = features_df.toArrow().sort_by("draw")
        labels = label_model.posterior(
            _to_matrix(train_table["votes"], len(labelling_fns))
        )
        weights = fit_logistic(
            _to_matrix(train_table["features"], 2 << _FEATURE_BITS), labels, _L2_PENALTY
        )
        names = [fn.name for fn in labelling_fns]
        return cls(
            dict(zip(names, label_model.accuracies().tolist(), strict=True)), weights
        )

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return the probability that a text is good, or 0 if it has no words."""
        return map_texts(partial(_score_texts, self.weights), text, "double")

    def accepts(
        self, text: ColumnOrName = "text", threshold: float = THRESHOLD
    ) -> Column:
        """Return whether a text's score is at least ``threshold``."""
        return self.score(text) >= threshold


def _apply_labelling_functions(
    texts: DataFrame, labelling_fns: Sequence[LabellingFunction]
) -> DataFrame:
    return_type = f"struct<{', '.join(f'{name}: double' for name in TEXT_METRICS)}>"
    metrics_df = texts.select(
        "text", map_texts(_compute_text_metrics, "text", return_type).alias("measures")
    )
    votes = F.array(*[fn.vote() for fn in labelling_fns])
    return metrics_df.select("text", "measures.*").select("text", votes.alias("votes"))


def _to_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(-1, width)


def _compute_text_metrics(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    hashes = words.hashes()
    lengths = words.ends - words.starts
    n_words = np.maximum(words.counts, 1)
    n_bytes = row_sums(lengths, words.offsets)
    byte_offsets = np.append(words.starts, len(words.data))[words.offsets]
    first_byte = words.data[words.starts]
    last_byte = words.data[words.ends - 1]
    last_before_punct = np.where(
        np.isin(last_byte, list(b".,:;?!")), words.data[words.ends - 2], last_byte
    )
    is_plain = (
        in_byte_class(first_byte, _LOWERCASE_BYTES)
        | in_byte_class(first_byte, _UPPERCASE_BYTES)
    ) & in_byte_class(last_before_punct, _LOWERCASE_BYTES)

    def byte_ratio(table: bytes) -> np.ndarray:
        positions = np.flatnonzero(in_byte_class(words.data, table))
        return np.diff(np.searchsorted(positions, byte_offsets)) / np.maximum(
            n_bytes, 1
        )

    def word_ratio(mask: np.ndarray) -> np.ndarray:
        return row_sums(mask, words.offsets) / n_words

    def flag_distinct(values: np.ndarray) -> np.ndarray:
        return is_run_start(np.sort((words.owners << 40) | top_bits(values, 40)))

    is_distinct_word = flag_distinct(hashes)
    top_word_count = np.zeros(len(texts), np.int64)
    run_starts = np.flatnonzero(is_distinct_word)
    np.maximum.at(
        top_word_count,
        words.owners[run_starts],
        np.diff(run_starts, append=len(hashes)),
    )
    return to_struct_array(
        words=words.counts.astype(float),
        word_length=n_bytes / n_words,
        symbols=byte_ratio(_SYMBOL_BYTES),
        capitals=byte_ratio(_UPPERCASE_BYTES),
        plain_words=word_ratio(is_plain),
        short_words=word_ratio(is_plain & (lengths <= 3)),
        full_stops=word_ratio(is_plain & np.isin(last_byte, list(b".?!"))),
        top_word=top_word_count / n_words,
        different_words=word_ratio(is_distinct_word),
        different_pairs=word_ratio(
            flag_distinct(
                mix64(_previous_word_hashes(hashes, words) * HASH_MULTIPLIER + hashes)
            )
        ),
    )


def _previous_word_hashes(hashes: np.ndarray, words: Words) -> np.ndarray:
    """Return the hash of each word's predecessor, or 0 for the first word of a text."""
    return np.where(is_run_start(words.owners), 0, np.roll(hashes, 1))


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return square-rooted term frequencies of hashed words, followed by those of word shapes.

    A shape encodes a word's bucketed length, its first byte and last two bytes (with letters and
    digits mapped to their character class), whether it repeats the previous word, and whether it
    is the first word of its text.
    """
    words = Words.of(texts)
    hashes = words.hashes()
    length_bucket = np.minimum(words.ends - words.starts, 12) // 3
    prev_hashes = _previous_word_hashes(hashes, words)
    shapes = 4 * length_bucket + 2 * (hashes == prev_hashes) + (prev_hashes == 0)
    for positions in (
        words.starts,
        np.maximum(words.ends - 2, words.starts),
        words.ends - 1,
    ):
        shapes = (shapes << 8) | _BYTE_SHAPE_TABLE[words.data[positions]]
    row_offsets = words.owners << _FEATURE_BITS
    counts = [
        np.bincount(
            row_offsets + top_bits(values, _FEATURE_BITS),
            minlength=len(texts) << _FEATURE_BITS,
        )
        for values in (hashes, mix64(shapes.view(np.uint64)))
    ]
    counts = np.hstack(
        [block.reshape(len(texts), -1) for block in counts], dtype=np.float32
    )
    return np.sqrt(counts / np.maximum(words.counts, 1, dtype=np.float32)[:, None])


def _build_byte_shape_table() -> np.ndarray:
    all_bytes = np.arange(256, dtype=np.uint8)
    class_masks = [
        in_byte_class(all_bytes, table)
        for table in (_LOWERCASE_BYTES, _UPPERCASE_BYTES, _DIGIT_BYTES)
    ]
    return np.select(class_masks, np.frombuffer(b"aA0", np.uint8), all_bytes)


_BYTE_SHAPE_TABLE = _build_byte_shape_table()


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    features = _extract_features(texts)
    return to_list_array(features.ravel(), np.full(len(texts), features.shape[1]))


def _score_texts(weights: np.ndarray, texts: pa.Array) -> pa.Array:
    def score_batch(batch: slice) -> np.ndarray:
        features = _extract_features(texts[batch])
        return features.any(axis=1) * sigmoid(features @ weights.astype(np.float64))

    batches = bounded_slices(np.ones(len(texts), np.int64), _TEXT_BATCH_SIZE)
    return pa.array(np.concatenate(list(map(score_batch, batches))))
