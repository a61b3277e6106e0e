"""The interpretable baseline: class-balanced logistic regression."""

from __future__ import annotations

import warnings
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bounceback.definitions import LABEL
from bounceback.functions.numbers import sigmoid
from bounceback.models.encoder import Encoder, FeatureSlot, read_slots
from bounceback.models.training_set import TrainingSet
from bounceback.sources.scratch import checkpoint_for_training
from bounceback.sources.tables import overwrite_table, create_small_df, table_path

MAX_ITERATIONS = 1000

# Newton's method converges quadratically, so the remaining error is about the last step squared.
_STEP_TOLERANCE = 1e-4


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model with an intercept and one coefficient per slot."""

    encoder: Encoder
    coefficients: tuple[float, ...]
    intercept: float = 0.0

    @classmethod
    def fit(
        cls, training_set: TrainingSet, inverse_penalty: float = 1.0
    ) -> LogisticModel:
        """Minimise summed, class-balanced log-loss plus an L2 penalty.

        The penalty is ``||coefficients||^2 / (2 * inverse_penalty)``; the intercept is not
        regularised. Each Newton step is one aggregation over the rows, and convergence usually
        takes fewer than ten. MLlib's L-BFGS needs many more iterations when there are rare
        categories, whose coefficients are determined mostly by the penalty.
        """
        return cls.fit_each({0: training_set}, inverse_penalty)[0]

    @classmethod
    def fit_each(
        cls, training_sets: Mapping[int, TrainingSet], inverse_penalty: float = 1.0
    ) -> dict[int, LogisticModel]:
        """Fit one model per training set, sharing each pass over the data.

        The sets must come from the same DataFrame, as returned by ``build_training_sets``.
        """
        if not training_sets:
            return {}
        sets = list(training_sets.values())
        slots = _slots_by_name(training_set.encoder for training_set in sets)
        columns = {name: f"slot_{index}" for index, name in enumerate(slots)}
        solvers = [
            _NewtonSolver(training_set, f"in_set_{index}", columns, inverse_penalty)
            for index, training_set in enumerate(sets)
        ]
        inputs = sets[0].usable.select(
            LABEL,
            *[slot.unscaled().alias(columns[name]) for name, slot in slots.items()],
            *[
                training_set.condition.alias(f"in_set_{index}")
                for index, training_set in enumerate(sets)
            ],
        )
        blocks = checkpoint_for_training(
            inputs.mapInArrow(_serialize_batches, "block binary")
        )
        for _ in range(MAX_ITERATIONS):
            pending = [solver for solver in solvers if not solver.has_converged]
            if not pending:
                break
            for solver, stats in zip(
                pending, _aggregate_search_stats(blocks, pending), strict=True
            ):
                solver.advance(stats)
        if not all(solver.has_converged for solver in solvers):
            warnings.warn(
                f"No convergence in {MAX_ITERATIONS} logistic steps", RuntimeWarning, 2
            )
        fitted_params = [solver.parameters.tolist() for solver in solvers]
        return {
            set_id: cls(training_sets[set_id].encoder, tuple(coefficients), intercept)
            for set_id, (*coefficients, intercept) in zip(
                training_sets, fitted_params, strict=True
            )
        }

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> LogisticModel:
        """Load the model from a model directory. A missing intercept defaults to 0."""
        slots = read_slots(spark, model_dir)
        coefficients = tuple(slot["coefficient"] for slot in slots)
        if None in coefficients:
            raise ValueError(
                f"{model_dir} holds an encoder but no logistic coefficients"
            )
        intercept = slots[0]["intercept"] if slots else None
        return cls(Encoder.from_slots(slots), coefficients, intercept or 0.0)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the ``feature_slots`` table, including each slot's name and coefficient."""
        overwrite_table(self.table(spark), table_path(model_dir, "feature_slots"))

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the encoder's table with ``coefficient`` and ``intercept`` columns added."""
        parameters = {
            "coefficient": F.get(F.lit(list(self.coefficients)), "position"),
            "intercept": F.lit(self.intercept),
        }
        return self.encoder.table(spark).withColumns(parameters)

    def probability(self) -> Column:
        """Return the readmission probability as a native Spark expression.

        The result is null if any numeric feature is null.
        """
        terms = (
            slot.encode(F.col(slot.source_column)) * coefficient
            for slot, coefficient in zip(
                self.encoder.slots, self.coefficients, strict=True
            )
        )
        return sigmoid(sum(terms, F.lit(self.intercept)))


def score_by_group(
    df: DataFrame, group_col: str, models: Mapping[int, LogisticModel]
) -> DataFrame:
    """Add ``proba`` using the model keyed by ``group_col``. Rows without a model are dropped.

    The weights are broadcast-joined, so the query plan does not grow with the number of models.
    """
    slots = _slots_by_name(model.encoder for model in models.values())

    def unscale_parameters(model: LogisticModel) -> tuple[float, list[float]]:
        offset = model.intercept
        weights = dict.fromkeys(slots, 0.0)
        for slot, coefficient in zip(
            model.encoder.slots, model.coefficients, strict=True
        ):
            center, scale = _get_scaling_params(slot)
            weights[slot.name] = coefficient / scale
            offset -= coefficient * center / scale
        return offset, list(weights.values())

    parameters = create_small_df(
        df.sparkSession,
        [(group, *unscale_parameters(model)) for group, model in models.items()],
        {group_col: "int", "_offset": "double", "_weights": "array<double>"},
    )
    terms = (
        slot.unscaled().cast("double") * F.expr(f"_weights[{index}]")
        for index, slot in enumerate(slots.values())
    )
    proba = sigmoid(sum(terms, F.col("_offset")))
    return df.join(F.broadcast(parameters), group_col).select(
        *df.columns, proba.alias("proba")
    )


def _slots_by_name(encoders: Iterable[Encoder]) -> dict[str, FeatureSlot]:
    return {slot.name: slot for encoder in encoders for slot in encoder.slots}


def _get_scaling_params(slot: FeatureSlot) -> tuple[float, float]:
    return (slot.center, slot.spread) if slot.is_numeric else (0.0, 1.0)


class _NewtonSolver:
    """Newton solver for one model. ``parameters`` holds the coefficients, then the intercept."""

    def __init__(
        self,
        training_set: TrainingSet,
        membership_col: str,
        columns: Mapping[str, str],
        inverse_penalty: float,
    ):
        slots = training_set.encoder.slots
        self._member = membership_col
        self._columns = [columns[slot.name] for slot in slots]
        self._scalings = [_get_scaling_params(slot) for slot in slots]
        self._weights = (
            training_set.size
            / 2
            / np.array([training_set.negatives, training_set.positives])
        )
        self._penalty = np.append(np.full(len(slots), 1 / inverse_penalty), 0.0)
        self.parameters = self._best = np.zeros(len(slots) + 1)
        self._lowest_loss = np.inf
        self.has_converged = False

    @property
    def n_sums(self) -> int:
        """The length of the array returned by ``measure``."""
        return 1 + len(self.parameters) + len(self.parameters) ** 2

    def measure(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the weighted log-loss, gradient and Hessian of a batch as one flat array.

        Only rows in this model's training set are included.
        """
        rows = batch.filter(batch[self._member])
        inputs = np.ones((len(self.parameters), rows.num_rows))
        for index, (center, scale) in enumerate(self._scalings):
            values = rows[self._columns[index]].to_numpy(zero_copy_only=False)
            inputs[index] = (values - center) / scale
        label = rows[LABEL].to_numpy()
        weight = self._weights[label]
        log_odds = self.parameters @ inputs
        softplus = np.logaddexp(0, log_odds)
        proba = np.exp(log_odds - softplus)
        loss = weight @ (softplus - label * log_odds)
        gradient = inputs @ (weight * (proba - label))
        inputs *= np.sqrt(weight * proba * (1 - proba))
        return np.concatenate([[loss], gradient, (inputs @ inputs.T).ravel()])

    def advance(self, stats: np.ndarray) -> None:
        """Take a Newton step, or halve the previous step if it increased the loss.

        ``stats`` is the output of ``measure`` summed over all batches.
        """
        if not np.isfinite(stats).all():
            raise ValueError(
                "Cannot fit a logistic model to features that are not finite"
            )
        n_params = len(self.parameters)
        loss = stats[0] + self._penalty @ self.parameters**2 / 2
        if loss > self._lowest_loss * (1 + 1e-12):
            self.parameters = (self.parameters + self._best) / 2
            return
        gradient = stats[1 : 1 + n_params] + self._penalty * self.parameters
        hessian = stats[1 + n_params :].reshape(n_params, n_params) + np.diag(
            self._penalty
        )
        step = np.linalg.solve(hessian, gradient)
        self._best, self._lowest_loss = self.parameters, loss
        self.parameters = self._best - step
        self.has_converged = np.abs(step).max() < _STEP_TOLERANCE


def _serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each batch to one binary ``block``.

    This avoids repeating the row-to-Arrow conversion, which costs more than a Newton step.
    """
    for batch in batches:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema) as writer:
            writer.write_batch(batch)
        yield pa.record_batch({"block": [sink.getvalue().to_pybytes()]})


def _deserialize_batches(
    serialized_batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in serialized_batches:
        for block in batch["block"]:
            yield from pa.ipc.open_stream(block.as_buffer())


def _aggregate_search_stats(
    blocks: DataFrame, solvers: Sequence[_NewtonSolver]
) -> list[np.ndarray]:
    """Sum each solver's ``measure`` output within each partition, then across partitions."""
    end_offsets = np.cumsum([solver.n_sums for solver in solvers])

    def sum_partition(
        serialized_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(end_offsets[-1])
        for batch in _deserialize_batches(serialized_batches):
            sums += np.concatenate([solver.measure(batch) for solver in solvers])
        yield pa.record_batch({"cell": np.arange(len(sums)), "value": sums})

    by_cell = blocks.mapInArrow(sum_partition, "cell bigint, value double").groupBy(
        "cell"
    )
    totals = (
        by_cell.agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")["value"]
        .to_numpy()
    )
    return np.split(totals, end_offsets[:-1])
