"""Language identification by kernel ridge regression on a string kernel.

The kernel is the blended spectrum presence kernel: the number of character n-grams, up to a maximum
length, that two passages share, normalised so that self-similarity is 1. N-grams are hashed. A
one-vs-rest regression per language is solved in the span of a set of landmark passages (the
Nyström method).

Presence features saturate on very long texts, where nearly every n-gram occurs. Each text is
therefore split into evenly sized passages, and their scores are averaged.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bounceback.functions.columns import ColumnOrName
from bounceback.functions.numbers import deterministic_uniform
from bounceback.llm.arrays import (
    HASH_MULTIPLIER,
    to_struct_array,
    counts_to_row_indices,
    concat_ranges,
    top_bits,
)
from bounceback.llm.learning import draw, join_sampled_rows, deduplicate_and_repartition
from bounceback.llm.texts import (
    SPACE,
    iter_text_chunks,
    letter_code_points,
    map_texts,
    sanitize_text,
)
from bounceback.sources.scratch import materialize
from bounceback.sources.tables import collect_bounded

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_PASSAGE_BATCH_SIZE = 32


@dataclass(frozen=True)
class SpectrumKernel:
    """N-grams of 1 to ``longest_gram`` letters and spaces, hashed into ``2 ** bits`` buckets."""

    longest_gram: int = 4
    bits: int = 15
    passage_chars: int = 2048

    def passages(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of passages as source text indices and a binary n-gram presence matrix.

        Texts without letters produce no passages.
        """
        code_points, offsets = letter_code_points(texts)
        lengths = np.diff(offsets)
        passage_counts = -(-lengths // self.passage_chars)
        text_idx = counts_to_row_indices(passage_counts)
        starts = (
            offsets[text_idx]
            + concat_ranges(0, passage_counts)
            * lengths[text_idx]
            // passage_counts[text_idx]
        )
        bounds = np.append(starts, len(code_points))
        for batch_start in range(0, len(text_idx), _PASSAGE_BATCH_SIZE):
            batch_bounds = bounds[batch_start : batch_start + _PASSAGE_BATCH_SIZE + 1]
            presence = self._presence(
                code_points[batch_bounds[0] : batch_bounds[-1]],
                batch_bounds - batch_bounds[0],
            )
            yield text_idx[batch_start : batch_start + _PASSAGE_BATCH_SIZE], presence

    def _presence(self, code_points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Build the presence matrix, padding with spaces so that no n-gram spans two passages."""
        padding = self.longest_gram - 1
        padded = np.insert(code_points, np.repeat(bounds, padding), SPACE).astype(
            np.uint64
        )
        row_starts = counts_to_row_indices(np.diff(bounds) + padding) << self.bits
        presence = np.zeros((len(bounds) - 1) << self.bits, np.float32)
        hashes = np.zeros(len(row_starts), np.uint64)
        for lag in range(self.longest_gram):
            hashes ^= padded[padding - lag : len(padded) - lag]
            hashes *= HASH_MULTIPLIER
            presence[row_starts + top_bits(hashes, self.bits)] = 1
        return presence.reshape(-1, 1 << self.bits)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. ``votes`` holds a weight per hashed n-gram and language."""

    kernel: SpectrumKernel
    languages: list[str]
    votes: Broadcast

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        rows_per_language: int = 1000,
        landmarks: int = 384,
        penalty: float = 0.01,
        kernel: SpectrumKernel = SpectrumKernel(),
    ) -> "LanguageModel":
        """Train on the ``text`` and ``lang`` of about ``rows_per_language`` ids per language.

        The sample is capped at ``rows_per_language`` times the number of languages. Rows with no
        language or no letters are ignored, and duplicates count once. Tasks accumulate the normal
        equations, whose size depends on the number of landmarks rather than the number of rows.
        """
        sample = _build_training_sample(labelled_df, rows_per_language)
        passages = _select_landmark_passages(sample, kernel, landmarks)
        languages = sorted(set(passages["lang"].to_pylist()))
        basis = np.zeros((passages.num_rows, 1 << kernel.bits), np.float32)
        for row, ngrams in zip(basis, passages["grams"].to_numpy(), strict=True):
            row[ngrams] = len(ngrams) ** -0.5
        weights = np.zeros((0, 0))
        if languages:
            gram_matrix, moments = _build_normal_equations(
                sample, kernel, basis, languages
            )
            ridge = penalty * (basis @ basis.T + 1e-4 * np.eye(len(basis)))
            weights = np.linalg.solve(gram_matrix + ridge, moments)
        # Convert landmark weights to n-gram weights: the same scores in far fewer operations.
        votes = basis.T @ weights.astype(np.float32)
        return cls(
            kernel, languages, labelled_df.sparkSession.sparkContext.broadcast(votes)
        )

    def identify(self, text: ColumnOrName = "text") -> Column:
        """Return a struct of the most likely ``lang`` and its ``score``, breaking ties by name.

        The score is that language's regression output, clipped to [0, 1]. It is low for mixed or
        unfamiliar text. Returns ``und`` and 0 if the text has no letters or the model has no
        languages.
        """
        predict = partial(_predict_languages, self.kernel, self.languages, self.votes)
        return map_texts(predict, text, "struct<lang: string, score: double>")

    def accepts(self, text: ColumnOrName = "text", min_score: float = 0.25) -> Column:
        """Return whether a text is in one of the model's languages."""
        prediction = self.identify(text)
        return (prediction.lang != UNDETERMINED) & (prediction.score >= min_score)


def _predict_languages(
    kernel: SpectrumKernel, languages: list[str], votes: Broadcast, texts: pa.Array
) -> pa.Array:
    augmented_weights = np.column_stack(
        [votes.value, np.ones(len(votes.value), np.float32)]
    )
    score_sums = np.zeros((len(texts), len(languages)))
    passage_counts = np.zeros(len(texts))
    for text_idx, presence in kernel.passages(texts):
        product = presence @ augmented_weights
        np.add.at(score_sums, text_idx, product[:, :-1] / np.sqrt(product[:, -1:]))
        np.add.at(passage_counts, text_idx, 1)
    undetermined_scores = np.where((passage_counts > 0) & bool(languages), -np.inf, 0.0)
    scores = np.column_stack(
        [undetermined_scores, score_sums / np.maximum(passage_counts, 1)[:, None]]
    )
    labels = pa.array([UNDETERMINED, *languages])
    return to_struct_array(
        lang=labels.take(scores.argmax(1)), score=scores.max(1).clip(0, 1)
    )


def _build_training_sample(labelled_df: DataFrame, rows_per_language: int) -> DataFrame:
    rows = labelled_df.select("doc_id", F.col("lang").cast("string"), "text").dropna(
        subset="lang"
    )
    language_counts = collect_bounded(
        rows.groupBy("lang").count(), MAX_LANGUAGES, "languages"
    )
    with_counts = rows.join(
        F.broadcast(rows.sparkSession.createDataFrame(language_counts)), "lang"
    )
    downsampled = with_counts.where(
        deterministic_uniform("doc_id") * F.col("count") < rows_per_language
    )
    sampled_ids = draw(
        downsampled.select("doc_id"), rows_per_language * language_counts.num_rows
    )
    sample = join_sampled_rows(rows, sampled_ids, "doc_id")
    return materialize(
        deduplicate_and_repartition(
            sample.select("lang", sanitize_text("text").alias("text"))
        )
    )


def _select_landmark_passages(
    sample: DataFrame, kernel: SpectrumKernel, landmarks: int
) -> pa.Table:
    """Return ``lang`` and hashed ``grams`` for one passage per text, with equal language quotas."""

    def extract_middle_passages(texts: pa.Array) -> pa.Array:
        passages_by_text = [[] for _ in texts]
        for text_indices, presence in kernel.passages(texts):
            for text_idx, row in zip(text_indices, presence, strict=True):
                passages_by_text[text_idx].append(np.flatnonzero(row))
        return pa.array(
            [passages[len(passages) // 2] for passages in passages_by_text],
            pa.list_(pa.int64()),
        )

    valid_df = sample.where(F.col("text").rlike(r"\pL"))
    landmarks_per_language = max(
        landmarks // max(valid_df.select("lang").distinct().count(), 1), 1
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("text")))
    selected_df = valid_df.withColumn("turn", rank).where(
        F.col("turn") <= landmarks_per_language
    )
    ngrams = map_texts(extract_middle_passages, "text", "array<bigint>").alias("grams")
    landmark_table = selected_df.select("lang", "turn", ngrams).toArrow()
    return landmark_table.sort_by([("lang", "ascending"), ("turn", "ascending")])


def _build_normal_equations(
    sample: DataFrame, kernel: SpectrumKernel, basis: np.ndarray, languages: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``K'K`` and ``K'Y``, where ``K`` is the passage-by-landmark kernel matrix."""
    shape = len(basis), len(basis) + len(languages)
    packed_basis = sample.sparkSession.sparkContext.broadcast(
        np.packbits(basis > 0, axis=1)
    )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        landmarks = np.unpackbits(packed_basis.value, axis=1).astype(np.float32)
        landmark_sizes = landmarks.sum(axis=1)
        sums = np.zeros(shape)
        for batch in batches:
            for target, language in zip(np.eye(len(languages)), languages, strict=True):
                language_texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for _, presence in chain.from_iterable(
                    map(kernel.passages, iter_text_chunks(language_texts))
                ):
                    overlaps = (presence @ landmarks.T).astype(np.float64)
                    kernel_values = overlaps / np.sqrt(
                        np.outer(presence.sum(axis=1), landmark_sizes)
                    )
                    sums += np.hstack(
                        [
                            kernel_values.T @ kernel_values,
                            np.outer(kernel_values.sum(axis=0), target),
                        ]
                    )
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    partial_sums = sample.mapInArrow(compute_partial_sums, "cell bigint, value double")
    totals = (
        partial_sums.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    return tuple(np.hsplit(totals["value"].to_numpy().reshape(shape), [len(basis)]))
