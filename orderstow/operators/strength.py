"""Bradley-Terry ratings of storage formats from pairwise comparisons.

Mean times are biased toward formats that fail on demanding runs. Ratings use only pairwise comparisons within a
run, so a missing format is neither rewarded nor penalized.
"""

import sys
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstow.functions.values import known
from orderstow.operators.history import pivot_by_format
from orderstow.schema import TIME_METRICS
from orderstow.sources.formats import FORMAT_NAMES

# Pickle this module by value so the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FORMAT_INDEX_PAIRS = tuple(combinations(range(len(FORMAT_NAMES)), 2))
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-13


def compute_format_ratings(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Return each format's comparison count, wins and strength per machine and timing metric. Strengths sum to 1.

    Spark aggregates the history into scores for the six format pairs per machine and metric; only those reach Python.
    """
    games, wins = [], []
    for left_idx, right_idx in _FORMAT_INDEX_PAIRS:
        left_time = F.get("measured", left_idx)
        right_time = F.get("measured", right_idx)
        games.append(F.count(left_time == right_time))
        wins.append(
            F.count_if(left_time < right_time) + F.count_if(left_time == right_time) / 2
        )
    scores = (
        pivot_by_format(runs, results, TIME_METRICS, known)
        .groupBy("machine", "metric")
        .agg(F.array(games).alias("games"), F.array(wins).alias("wins"))
    )
    return scores.mapInArrow(
        _rate_batches,
        "machine string, metric string, format_name string, games bigint, wins double, strength double",
    )


def _rate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    left_idx, right_idx = np.array(_FORMAT_INDEX_PAIRS).T
    for batch in batches:
        games, wins = (
            batch[name].flatten().to_numpy().reshape(-1, len(_FORMAT_INDEX_PAIRS))
            for name in ("games", "wins")
        )
        win_matrix = np.zeros((len(batch), len(FORMAT_NAMES), len(FORMAT_NAMES)))
        win_matrix[:, left_idx, right_idx], win_matrix[:, right_idx, left_idx] = (
            wins,
            games - wins,
        )
        row_indices = np.repeat(np.arange(len(batch)), len(FORMAT_NAMES))
        yield pa.record_batch(
            {
                "machine": batch["machine"].take(row_indices),
                "metric": batch["metric"].take(row_indices),
                "format_name": pa.array(FORMAT_NAMES * len(batch), pa.string()),
                "games": (win_matrix.sum(axis=1) + win_matrix.sum(axis=2))
                .astype(np.int64)
                .ravel(),
                "wins": win_matrix.sum(axis=2).ravel(),
                "strength": fit_bradley_terry(win_matrix).ravel(),
            }
        )


def fit_bradley_terry(win_matrix: np.ndarray) -> np.ndarray:
    """Fit strengths for a batch of groups, where ``win_matrix[group, a, b]`` is the number of wins of a over b.

    Each pair gets one extra tie as a pseudo-count, which keeps an unbeaten format's strength below 1. Newton's method
    on the log-strengths converges in a few dozen steps even where the usual fixed-point iteration takes millions.
    """
    identity = np.eye(win_matrix.shape[-1])
    win_matrix = win_matrix + 0.5 * (1 - identity)
    loss_matrix = win_matrix.swapaxes(1, 2)
    log_strengths = np.zeros(win_matrix.shape[:2])
    for _ in range(_MAX_ITERATIONS):
        win_prob = 1 / (
            1 + np.exp(log_strengths[:, None, :] - log_strengths[:, :, None])
        )
        loss_prob = win_prob.swapaxes(1, 2)
        gradient = (win_matrix * loss_prob - loss_matrix * win_prob).sum(axis=2)
        variance = (win_matrix + loss_matrix) * win_prob * loss_prob
        neg_hessian = identity * variance.sum(axis=2, keepdims=True) - variance
        # Only differences in log-strength matter, so fix the first at 0. Cap steps at 1 to avoid overshooting.
        step = np.linalg.solve(neg_hessian[:, 1:, 1:], gradient[:, 1:, None])[:, :, 0]
        log_strengths[:, 1:] += step / np.maximum(
            1, np.abs(step).max(axis=1, keepdims=True)
        )
        if np.all(np.abs(step) < _TOLERANCE):
            break
    return np.exp(log_strengths) / np.exp(log_strengths).sum(axis=1, keepdims=True)
