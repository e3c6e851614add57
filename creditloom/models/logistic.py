"""Ridge logistic regression using Newton's method, with one distributed pass over the data per iteration."""

import logging
from collections.abc import Callable, Generator, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.names import quoted
from creditloom.operators.packed import PackedRows

log = logging.getLogger(__name__)

MAX_PASSES = 1000

# A fit converges when a full Newton step changes every row's log odds by less than this relative tolerance.
# Loss improvement is an unreliable criterion: an outlier keeps it near 0 for many steps until its own loss decays.
_CONVERGENCE_TOLERANCE = 1e-3

# Maximum number of fits per pass. Each adds one Hessian to task memory and to the collected result.
_PASS_FITS = 32


@dataclass(frozen=True)
class LogisticModel:
    """A logistic model on centred features, with log odds ``intercept + coefficients @ (x - centres)``."""

    intercept: float
    coefficients: Sequence[float]
    centres: Sequence[float]

    def probability(self, input_cols: Sequence[str]) -> Column:
        """Return the predicted probability expression. ``input_cols`` must not contain null values."""
        feature_params = zip(self.coefficients, map(quoted, input_cols), self.centres)
        terms = (
            f"{coefficient!r}D * ({name} - ({centre!r}D))"
            for coefficient, name, centre in feature_params
        )
        return 1 / (1 + F.exp(-self.intercept - F.expr(" + ".join(["0D", *terms]))))


class Fold(NamedTuple):
    """A training fold covering the first ``periods`` periods, with missing values imputed from ``centres``."""

    periods: int
    centres: Sequence[float]
    class_weights: Sequence[float]


class _ObjectiveState(NamedTuple):
    """The objective and its derivatives at a point, and the maximum relative change in log odds from the last step."""

    loss: float
    gradient: np.ndarray
    hessian: np.ndarray
    movement: float


# Maps a batch's design matrix, labels and weights to partial aggregates: an array reduced by sum and a scalar by max.
_Aggregator = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, float]]


def fit_logistic_models(
    examples: DataFrame | PackedRows, folds: Sequence[Fold], scaled: bool = False
) -> list[LogisticModel]:
    """Fit one model per fold, minimising the weighted log loss plus half the sum of squared coefficients.

    ``examples`` has the columns ``values`` (an array), ``label`` and ``period`` (zero-based). If ``scaled``, the
    penalty applies to the standardised coefficients. Folds iterate in lockstep so they can share each data scan.
    """
    packed = examples if isinstance(examples, PackedRows) else PackedRows.of(examples)
    models = {}
    for start in range(0, len(folds), _PASS_FITS):
        fold_batch = folds[start : start + _PASS_FITS]
        penalties = (
            _compute_fold_variances(packed, fold_batch)
            if scaled
            else [np.ones(len(fold.centres)) for fold in fold_batch]
        )
        solvers = {
            fold_idx: _newton_solver(np.append(0.0, penalty))
            for fold_idx, penalty in enumerate(penalties, start)
        }
        pending = {fold_idx: next(solver) for fold_idx, solver in solvers.items()}
        while pending:
            results = _aggregate_folds(
                packed,
                [
                    (folds[fold_idx], aggregator)
                    for fold_idx, aggregator in pending.items()
                ],
            )
            for fold_idx, result in zip(list(pending), results):
                try:
                    pending[fold_idx] = solvers[fold_idx].send(result)
                except StopIteration as stop:
                    models[fold_idx] = LogisticModel(
                        stop.value[0], stop.value[1:], list(folds[fold_idx].centres)
                    )
                    del pending[fold_idx]
    return [models[fold_idx] for fold_idx in range(len(folds))]


def _newton_solver(
    ridge: np.ndarray,
) -> Generator[_Aggregator, tuple[np.ndarray, float], list[float]]:
    """Run one fit as a coroutine that yields aggregators, receives their results and returns the fitted parameters.

    Halves any step that increases the objective. Logs a warning if the fit has not converged after ``MAX_PASSES``.
    """

    def evaluate_objective(
        at: np.ndarray, step: np.ndarray
    ) -> Generator[_Aggregator, tuple[np.ndarray, float], _ObjectiveState]:
        sums, max_change = yield partial(_loss_sums, at, step)
        (loss,), gradient, hessian = np.split(sums, [1, 1 + len(at)])
        hessian = hessian.reshape(len(at), -1) + np.diag(ridge)
        return _ObjectiveState(
            loss + ridge @ at**2 / 2, gradient + ridge * at, hessian, max_change
        )

    parameters, step_size = np.zeros_like(ridge), 1.0
    current = yield from evaluate_objective(parameters, parameters)
    for _ in range(MAX_PASSES - 1):
        step = step_size * _newton_step(current)
        trial = yield from evaluate_objective(parameters + step, step)
        if not trial.loss <= current.loss * (1 + 1e-12):
            step_size /= 2
            continue
        parameters, current = parameters + step, trial
        if trial.movement < _CONVERGENCE_TOLERANCE * step_size:
            break
        step_size = min(1.0, 4 * step_size)
    else:
        log.warning(
            "the logistic regression has not converged after %d passes", MAX_PASSES
        )
    return parameters.tolist()


def _newton_step(state: _ObjectiveState) -> np.ndarray:
    # Scale the Hessian to a unit diagonal so the solve is stable for features of very different magnitudes.
    scale = 1 / np.sqrt(np.maximum(np.diag(state.hessian), 1e-300))
    return (
        -scale
        * np.linalg.lstsq(
            state.hessian * np.outer(scale, scale), state.gradient * scale, rcond=1e-15
        )[0]
    )


def _compute_fold_variances(
    examples: PackedRows, folds: Sequence[Fold]
) -> list[np.ndarray]:
    """Compute the sample variance of each imputed feature per fold, using 1 for constant features."""
    variances = []
    for stats, _ in _aggregate_folds(examples, [(fold, _power_sums) for fold in folds]):
        row_count, (sums, sums_of_squares) = stats[0], stats.reshape(2, -1)[:, 1:]
        variance = (sums_of_squares - sums * (sums / row_count)) / (row_count - 1)
        variances.append(np.where(variance > 0, variance, 1.0))
    return variances


def _power_sums(design: np.ndarray, *_: np.ndarray) -> tuple[np.ndarray, float]:
    return np.concatenate([design.sum(axis=0), (design**2).sum(axis=0)]), 0.0


def _loss_sums(
    at: np.ndarray,
    step: np.ndarray,
    design: np.ndarray,
    label: np.ndarray,
    weight: np.ndarray,
) -> tuple[np.ndarray, float]:
    sign = 2.0 * label - 1
    margin = sign * (design @ at)
    loss = np.logaddexp(0, -margin)
    error_prob = np.exp(-np.logaddexp(0, margin))
    weighted_design = design * np.sqrt(weight * error_prob * np.exp(-loss))[:, None]
    sums = np.concatenate(
        [
            [weight @ loss],
            -(weight * sign * error_prob) @ design,
            (weighted_design.T @ weighted_design).ravel(),
        ]
    )
    return sums, np.max(np.abs(design @ step) / (1 + np.abs(margin)))


def _aggregate_folds(
    examples: PackedRows, wanted: Sequence[tuple[Fold, _Aggregator]]
) -> list[tuple[np.ndarray, float]]:
    """Evaluate every aggregator over its fold's rows in a single pass."""
    partials_df = examples.map(
        partial(_aggregate_partition, wanted),
        "fit long, cell long, sum double, peak double",
    )
    totals = (
        partials_df.groupBy("fit", "cell")
        .agg(F.sum("sum"), F.max("peak"))
        .toArrow()
        .sort_by("cell")
    )
    fit_ids, _, sums, maxima = (values.to_numpy() for values in totals.columns)
    return [
        (sums[fit_ids == fit_id], maxima[fit_ids == fit_id].max())
        for fit_id in range(len(wanted))
    ]


def _aggregate_partition(
    wanted: Sequence[tuple[Fold, _Aggregator]], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        periods = batch["period"].to_numpy()
        labels = batch["label"].to_numpy()
        values = (
            batch["values"]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(batch), -1)
        )
        # Sort by period so that each fold's rows form a prefix of the batch.
        order = periods.argsort(kind="stable")
        periods = periods[order]
        labels = labels[order]
        values = np.insert(values[order], 0, 1.0, axis=1)
        nan_indices = np.flatnonzero(np.isnan(values))
        for fit_id, (fold, aggregator) in enumerate(wanted):
            if row_count := periods.searchsorted(fold.periods):
                design = values[:row_count] - np.append(0.0, fold.centres)
                design.put(nan_indices[: nan_indices.searchsorted(design.size)], 0.0)
                sums, max_value = aggregator(
                    design,
                    labels[:row_count],
                    np.take(fold.class_weights, labels[:row_count] == 1),
                )
                running_sums, running_max = totals.get(fit_id, (0.0, 0.0))
                totals[fit_id] = running_sums + sums, max(running_max, max_value)
    for fit_id, (sums, max_value) in totals.items():
        size = len(sums)
        yield pa.record_batch(
            {
                "fit": [fit_id] * size,
                "cell": np.arange(size),
                "sum": sums,
                "peak": np.full(size, max_value),
            }
        )
