"""Score texts for toxicity after they have been restored by ``deobfuscation``.

The model learns a small lexicon of *cues* (words or word stems) from labelled texts. Logistic
regression then maps a text's cue count to a probability, relative to the count that a non-toxic
text of the same length could contain by chance. Length alone therefore never makes a text toxic.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.functions.columns import ColumnOrName
from bounceback.llm.arrays import (
    to_list_array,
    to_struct_array,
    counts_to_offsets,
    is_run_start,
    counts_to_row_indices,
    concat_ranges,
    row_sums,
)
from bounceback.llm.deobfuscation import Deobfuscator, RestoredTexts
from bounceback.llm.families import drop_near_duplicates_per_label
from bounceback.llm.learning import (
    draw,
    fit_logistic,
    join_sampled_rows,
    sigmoid,
    deduplicate_and_repartition,
)
from bounceback.llm.texts import (
    Words,
    to_code_points,
    is_letter,
    map_texts,
    sanitize_text,
    with_trailing_space,
)
from bounceback.sources.scratch import materialize
from bounceback.sources.sizing import broadcast_if_fits

THRESHOLD = 0.7

# A cue is either a whole word, marked by a trailing space, or a prefix of longer words.
_SHORTEST_STEM = 3
_LONGEST_STEM = 9
_LONGEST_WORD = 40

# Number of stems collected to the driver per round. Does not affect which cues are selected.
_STEMS_AT_ONCE = 2048

# A word cannot be a cue if it is in at least this many non-toxic texts, and in fewer toxic ones.
_NON_TOXIC_PRIOR_COUNT = 3

# The minimum log-likelihood ratio for a cue, and the factor that discounts a toxic text's weight
# for each already selected cue it contains.
_MIN_GAIN = 7.0
_EXPLAINED_THRESHOLD = 0.9

# Cue frequency varies by language and topic, so allow a text this multiple of the mean rate.
_ALLOWANCE = 15
_L2_PENALTY = 0.05


class CueMatches(NamedTuple):
    """The indices of the ``cues`` matched in each text, including repeats, and its word count."""

    cues: pa.ListArray
    length: pa.Array

    def present(self) -> np.ndarray:
        """Return an array with three rows: text index, cue index and occurrence count."""
        pairs = [
            self.cues.value_parent_indices().to_numpy(),
            self.cues.flatten().to_numpy(),
        ]
        return np.vstack(np.unique(pairs, axis=1, return_counts=True))


class Lexicon(NamedTuple):
    """The ``cues``, non-toxic words that start with a cue, and each cue's rate in non-toxic text."""

    cues: tuple[str, ...] = ()
    exceptions: tuple[str, ...] = ()
    chances: np.ndarray = np.zeros(0)

    def find(self, restored: RestoredTexts) -> CueMatches:
        """Match cues once per distinct unit, splitting into words only units that may contain one.

        Every word in a unit counts, both for cue matching and towards the text length.
        """
        unit_hits = np.zeros(len(restored.units), np.int64)
        cue_ids = np.zeros(0, np.int32)
        if self.cues:
            is_candidate = pc.match_substring_regex(
                restored.units, "|".join(map(str.strip, self.cues))
            )
            candidates = pc.indices_nonzero(is_candidate)
            word_lists = pc.split_pattern_regex(
                restored.units.take(candidates), r"\PL+"
            )
            unit_idx = candidates.take(word_lists.value_parent_indices())
            words = word_lists.flatten()
            pattern = f"^(?P<cue>{'|'.join(self.cues)})"
            (stem,) = pc.extract_regex(with_trailing_space(words), pattern).flatten()
            is_exception = pc.is_in(words, pa.array(self.exceptions, pa.string()))
            is_match = pc.and_not(pc.not_equal(stem, words), is_exception)
            cue_ids = pc.index_in(stem.filter(is_match), pa.array(self.cues)).to_numpy()
            np.add.at(unit_hits, unit_idx.filter(is_match).to_numpy(), 1)
        hits = unit_hits[restored.indices]
        matched_units = restored.indices[hits > 0]
        matched_cues = cue_ids[
            concat_ranges(
                counts_to_offsets(unit_hits)[matched_units], unit_hits[matched_units]
            )
        ]
        word_counts = row_sums(
            _count_words(restored.units)[restored.indices], restored.offsets
        )
        return CueMatches(
            to_list_array(matched_cues, row_sums(hits, restored.offsets)),
            pa.array(word_counts),
        )

    def with_chances(self, non_toxic: CueMatches) -> "Lexicon":
        """Estimate background cue rates, counting a cue once per text so no single text skews them."""
        doc_freqs = np.bincount(non_toxic.present()[1], minlength=len(self.cues))
        return self._replace(
            chances=(doc_freqs + 0.1) / (non_toxic.length.to_numpy().sum() + 1000)
        )

    def features(self, matches: CueMatches) -> np.ndarray:
        """Return an intercept and the log-scaled excess of cue hits over those allowed by chance."""
        (text_idx, cue_idx, hits), lengths = (
            matches.present(),
            matches.length.to_numpy(),
        )
        allowed = np.minimum(
            hits, _ALLOWANCE * lengths[text_idx] * self.chances[cue_idx]
        )
        hits, allowed = (
            np.bincount(text_idx, counts, len(lengths)) for counts in (hits, allowed)
        )
        excess = (hits - allowed) / np.sqrt(1 + allowed)
        return np.column_stack([np.ones(len(lengths)), np.log1p(excess)])


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier made of a deobfuscator, a lexicon and logistic regression weights."""

    deobfuscator: Deobfuscator
    lexicon: Lexicon
    weights: np.ndarray

    @classmethod
    def fit(
        cls, documents: DataFrame, labels: DataFrame, labelled_rows: int = 20_000
    ) -> "ToxicityModel":
        """Fit the deobfuscator on all documents and the classifier on up to ``labelled_rows``.

        ``labels`` has ``doc_id`` and ``toxic`` (1 or 0). Other values are ignored, and conflicting
        labels resolve to 1. Exact and near-duplicates with the same label count once. Unless both
        classes are present, no cues are learned and every text gets the same score, which is 0.5
        if there are no labels at all.
        """
        deobfuscator = Deobfuscator.fit(documents)
        toxic = F.col("toxic").cast("int")
        valid_labels = labels.where(F.col("doc_id").isNotNull() & toxic.isin(0, 1))
        doc_labels = valid_labels.groupBy("doc_id").agg(
            (F.max(toxic) == 1).alias("toxic")
        )
        texts = documents.select("doc_id", sanitize_text("text").alias("text"))
        raw_sample = deduplicate_and_repartition(
            join_sampled_rows(texts, draw(doc_labels, labelled_rows), "doc_id")
        )
        restored = deobfuscator.restored_text().alias("text")
        sample = materialize(
            raw_sample.select(F.xxhash64("text").alias("key"), "toxic", restored)
        )
        sample = drop_near_duplicates_per_label(sample, "toxic")

        lexicon = _learn_lexicon(sample)
        toxic, *match_columns = _match_cues_in_sample(sample, lexicon)
        lexicon = lexicon.with_chances(
            CueMatches(*[values.filter(pc.invert(toxic)) for values in match_columns])
        )
        features = lexicon.features(CueMatches(*match_columns))
        targets = toxic.to_numpy(zero_copy_only=False)
        return cls(deobfuscator, lexicon, fit_logistic(features, targets, _L2_PENALTY))

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return the probability that a text is toxic. Empty texts score like texts with no cues."""
        deobfuscator = self.deobfuscator
        lexicon = self.lexicon
        weights = self.weights

        def predict_proba(texts: pa.Array) -> pa.Array:
            matches = lexicon.find(deobfuscator.restore(texts))
            return pa.array(sigmoid(lexicon.features(matches) @ weights))

        return map_texts(predict_proba, text, "double")

    def accepts(
        self, text: ColumnOrName = "text", threshold: float = THRESHOLD
    ) -> Column:
        """Return whether a text scores below the threshold."""
        return self.score(text) < threshold


def _count_words(units: pa.Array) -> np.ndarray:
    """Count the letter runs in each unit. A unit with no letters counts as one word."""
    code_points, offsets = to_code_points(units)
    letter_mask = is_letter(code_points)
    is_word_start = letter_mask & is_run_start(
        letter_mask, counts_to_row_indices(np.diff(offsets))
    )
    return np.maximum(row_sums(is_word_start, offsets), 1)


def _match_cues_in_sample(sample: DataFrame, lexicon: Lexicon) -> list[pa.Array]:
    """Return the labels of an already deobfuscated sample, followed by its ``CueMatches`` fields."""

    def match_cues(texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        dict_array = words.strings().dictionary_encode()
        restored = RestoredTexts(
            dict_array.dictionary, dict_array.indices.to_numpy(), words.offsets
        )
        return to_struct_array(**lexicon.find(restored)._asdict())

    matches = map_texts(match_cues, "text", "struct<cues: array<int>, length: bigint>")
    table = (
        sample.select("toxic", matches.alias("found"))
        .select("toxic", "found.*")
        .toArrow()
    )
    return [values.combine_chunks() for values in table.columns]


def _learn_lexicon(sample: DataFrame) -> Lexicon:
    """Count all words and stems per class in Spark, then select cues from the candidate stems."""
    word = F.explode(F.array_distinct(F.split("text", r"\PL+"))).alias("word")
    doc_words = sample.select("key", "toxic", word).where(
        F.length("word").between(1, _LONGEST_WORD)
    )
    word_counts = materialize(
        doc_words.groupBy("word").agg(
            F.count_if("toxic").alias("bad"), F.count("*").alias("texts")
        )
    )
    precision = F.try_divide(F.sum("bad"), F.sum("texts"))
    (base_rate,) = word_counts.select(precision).first()
    if base_rate in (None, 0, 1):
        return Lexicon()

    is_non_toxic = F.expr(f"texts - bad >= greatest({_NON_TOXIC_PRIOR_COUNT}, bad + 1)")
    stems = word_counts.withColumn("stem", F.explode(_word_stems(F.col("word"))))
    candidate_stems = (
        stems.where(~is_non_toxic)
        .groupBy("stem")
        .agg(F.sum("bad").alias("bad"), precision.alias("precision"))
        .where(F.col("precision") > (1 + 2 * base_rate) / 3)
        # This term is an upper bound on a stem's gain, which discounting can only lower.
        .where(F.col("bad") * F.log(F.col("precision") / base_rate) >= _MIN_GAIN)
    )
    candidate_words = stems.where(~is_non_toxic).join(
        candidate_stems.select("stem"), "stem"
    )
    candidate_words = broadcast_if_fits(
        materialize(candidate_words.select("word", "stem"))
    )
    support = (
        doc_words.join(candidate_words, "word").groupBy("stem", "key", "toxic").count()
    )
    cues = _select_cues(materialize(support), base_rate)

    exception_words = stems.where(is_non_toxic & F.col("stem").isin(cues))
    exception_rows = exception_words.select("word").collect()
    return Lexicon(tuple(cues), tuple(sorted(row.word for row in exception_rows)))


def _word_stems(word: Column) -> Column:
    prefixes = [
        F.when(F.length(word) > length, F.left(word, F.lit(length)))
        for length in range(_SHORTEST_STEM, _LONGEST_STEM + 1)
    ]
    return F.array_compact(F.array(F.concat(word, F.lit(" ")), *prefixes))


def _select_cues(support: DataFrame, base_rate: float) -> list[str]:
    """Greedily select the stems that best explain the toxic texts not yet covered by a cue.

    ``support`` holds the number of distinct words per stem and text. Discounting covered texts
    avoids selecting the other words of a passage shared by toxic texts. Ties go to the longest
    stem, which is the least likely to be a prefix of a non-toxic word.

    Spark ranks all remaining stems and the top ones are collected to the driver. Gains only
    decrease, so selection can continue locally while they beat the best uncollected stem. The
    remaining stems are then re-ranked.
    """
    toxic_weight = F.sum("unexplained")
    non_toxic_weight = F.sum("harmless")
    precision = F.greatest(
        F.try_divide(toxic_weight, toxic_weight + non_toxic_weight), F.lit(base_rate)
    )
    precision = F.least(precision, F.lit(1 - 1e-9))
    gain = toxic_weight * F.log(precision / base_rate)
    gain += non_toxic_weight * F.log((1 - precision) / (1 - base_rate))
    cues = []
    while True:
        remaining = _remaining_support(support, cues)
        gains = remaining.groupBy("stem").agg(F.round(gain, 6).alias("gain"))
        ranked = (
            gains.where(F.col("gain") >= _MIN_GAIN)
            .orderBy("gain", F.length("stem"), "stem", ascending=False)
            .take(_STEMS_AT_ONCE + 1)
        )
        if not ranked:
            return cues
        top_rows, overflow = ranked[:_STEMS_AT_ONCE], ranked[_STEMS_AT_ONCE:]
        top_stems = support.sparkSession.createDataFrame(
            pa.table({"stem": [row.stem for row in top_rows]})
        )
        top_support = remaining.join(F.broadcast(top_stems), "stem").toArrow()
        selected = _select_cues_greedily(
            top_support, base_rate, overflow[0].gain if overflow else 0.0
        )
        cues += selected
        if not (overflow and selected):
            return cues


def _remaining_support(support: DataFrame, cues: list[str]) -> DataFrame:
    """Return ``harmless`` and discounted toxic (``unexplained``) counts of stems overlapping no cue."""
    stem = F.col("stem")
    toxic = F.col("toxic")
    word_count = F.col("count").cast("double")
    unexplained = word_count
    if cues:
        selected = F.lit(cues)
        hits = support.where(toxic & F.array_contains(selected, stem))
        cue_counts = hits.groupBy("key").agg(F.count("*").alias("held"))
        overlaps_cue = F.exists(
            selected, lambda cue: stem.startswith(cue) | cue.startswith(stem)
        )
        support = support.where(~overlaps_cue).join(
            F.broadcast(cue_counts), "key", "left"
        )
        unexplained = word_count * F.pow(
            _EXPLAINED_THRESHOLD, F.coalesce("held", F.lit(0))
        )
    return support.select(
        "stem",
        "key",
        F.when(toxic, unexplained).otherwise(0.0).alias("unexplained"),
        F.when(toxic, 0.0).otherwise(word_count).alias("harmless"),
    )


def _select_cues_greedily(
    support: pa.Table, base_rate: float, cutoff_gain: float
) -> list[str]:
    """Select the best stem, then keep selecting while the best gain exceeds ``cutoff_gain``."""
    stems, stem_idx = np.unique(
        support["stem"].to_numpy().astype(str), return_inverse=True
    )
    text_keys = support["key"].to_numpy()
    unexplained = support["unexplained"].to_numpy().copy()
    non_toxic_weight = np.bincount(stem_idx, support["harmless"].to_numpy())
    cues, is_candidate = [], np.ones(len(stems), bool)
    while is_candidate.any():
        toxic_weight = np.bincount(stem_idx, unexplained)
        precision = np.clip(
            toxic_weight / (toxic_weight + non_toxic_weight), base_rate, 1 - 1e-9
        )
        gain = toxic_weight * np.log(precision / base_rate)
        gain += non_toxic_weight * np.log((1 - precision) / (1 - base_rate))
        best = np.lexsort((np.strings.str_len(stems), gain.round(6), is_candidate))[-1]
        if gain[best] < _MIN_GAIN or (cues and gain[best].round(6) <= cutoff_gain):
            break
        cues.append(cue := str(stems[best]))
        unexplained[
            np.isin(text_keys, text_keys[stem_idx == best])
        ] *= _EXPLAINED_THRESHOLD
        is_candidate &= ~np.strings.startswith(stems, cue) & ~np.strings.startswith(
            cue, stems
        )
    return cues
