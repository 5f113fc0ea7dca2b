"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over candidate segments.

A segmentation splits a token window into entities and single outside tokens. Its score is the sum
of each entity's feature weights for its kind, plus the transition scores between the labels of
adjacent segments. Label 0 is outside, and label ``n`` is ``KINDS[n - 1]``. Boundary ``n`` lies
before token ``n``.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purser.llm.pii.screening import CandidateScreener
from purser.llm.pii.segments import N_FEATURES, LatticeColumn, TokenWindow, stretches
from purser.llm.pii.spans import KINDS, Span
from purser.llm.workers import ship_library
from purser.sources.files import read_json, write_json
from purser.sources.scratch import scratch_scope, stage

N_LABELS = 1 + len(KINDS)

Segment = tuple[int, int, int]
"""An entity's first token index, last token index and label."""

_logsumexp = np.logaddexp.reduce


def _outside_only_scores() -> np.ndarray:
    return np.where(np.arange(N_LABELS) == 0, 0.0, -np.inf)


@dataclass(frozen=True, eq=False)
class SemiMarkovCRF:
    """A semi-Markov CRF. ``parameters`` holds the weights by feature and kind, then transitions."""

    parameters: np.ndarray = field(
        default_factory=lambda: np.zeros(
            N_FEATURES * len(KINDS) + N_LABELS**2, np.float32
        )
    )

    @property
    def weights(self) -> np.ndarray:
        return self.parameters[: -(N_LABELS**2)].reshape(N_FEATURES, len(KINDS))

    @property
    def transitions(self) -> np.ndarray:
        return self.parameters[-(N_LABELS**2) :].reshape(N_LABELS, N_LABELS)

    def best_segments(
        self, columns: Iterable[LatticeColumn], n_tokens: int
    ) -> list[Segment]:
        """Return the entities of the Viterbi path, decoding boundaries and kinds jointly."""
        weights = self.weights
        transitions = self.transitions
        # Best prefix score for a segment starting at each boundary, and the backpointers.
        prefix_scores = np.empty((n_tokens, N_LABELS))
        prev_label = np.empty((n_tokens, N_LABELS), np.int8)
        first_token = np.empty((n_tokens, N_LABELS), np.int32)
        best_scores = _outside_only_scores()
        for token, (firsts, features) in enumerate(columns):
            path_scores = best_scores[:, None] + transitions
            prefix_scores[token], prev_label[token] = path_scores.max(
                axis=0
            ), path_scores.argmax(axis=0)
            best_scores = np.full(N_LABELS, -np.inf)
            best_scores[0], first_token[token, 0] = prefix_scores[token, 0], token
            if firsts:
                candidate_scores = prefix_scores[firsts, 1:] + weights[features].sum(
                    axis=1
                )
                best_scores[1:] = candidate_scores.max(axis=0)
                first_token[token, 1:] = np.take(
                    firsts, candidate_scores.argmax(axis=0)
                )

        segments = []
        last = n_tokens - 1
        label = int(np.argmax(best_scores + transitions[:, 0]))
        while last >= 0:
            first = int(first_token[last, label])
            if label:
                segments.append((first, last, label))
            last = first - 1
            label = int(prev_label[first, label])
        return segments[::-1]

    def spans(self, text: str) -> Iterator[Span]:
        """Yield the entity spans from the best segmentation of each line, in text order."""
        for window in CandidateScreener(self.weights, self.transitions).stretches(text):
            for first, last, label in self.best_segments(window.columns(), len(window)):
                yield Span(KINDS[label - 1], *window.characters(first, last))

    def marginals(
        self, columns: Sequence[LatticeColumn]
    ) -> tuple[dict[int, np.ndarray], np.ndarray]:
        """Compute segment marginals and expected transition counts using forward-backward.

        The marginals are keyed by last token index and give each candidate's probability per kind.
        """
        weights = self.weights
        transitions = self.transitions
        n_tokens = len(columns)
        scores = {
            n: weights[c.features].sum(axis=1)
            for n, c in enumerate(columns)
            if c.firsts
        }
        alpha_end, alpha_start, beta_start, beta_end = np.full(
            (4, n_tokens + 1, N_LABELS), -np.inf
        )
        alpha_end[0] = beta_start[n_tokens] = _outside_only_scores()
        for token, (firsts, _) in enumerate(columns):
            alpha_start[token] = _logsumexp(alpha_end[token][:, None] + transitions)
            alpha_end[token + 1, 0] = alpha_start[token, 0]
            if firsts:
                alpha_end[token + 1, 1:] = _logsumexp(
                    alpha_start[firsts, 1:] + scores[token]
                )
        for token, (firsts, _) in reversed(list(enumerate(columns))):
            beta_end[token] = _logsumexp(transitions + beta_start[token + 1], axis=1)
            beta_start[token, 0] = beta_end[token, 0]
            if firsts:
                suffix_scores = scores[token] + beta_end[token, 1:]
                beta_start[firsts, 1:] = np.logaddexp(
                    beta_start[firsts, 1:], suffix_scores
                )

        log_z = _logsumexp(alpha_end[n_tokens] + transitions[:, 0])
        segment_probs = {
            token: np.exp(
                alpha_start[columns[token].firsts, 1:]
                + segment_scores
                + beta_end[token, 1:]
                - log_z
            )
            for token, segment_scores in scores.items()
        }
        transition_probs = np.exp(
            alpha_end[:, :, None] + transitions + beta_start[:, None, :] - log_z
        )
        return segment_probs, transition_probs.sum(axis=0)

    @classmethod
    @scratch_scope()
    def fit(
        cls,
        examples: DataFrame,
        *,
        n_shards: int = 4,
        n_epochs: int = 2,
        step_size: float = 0.5,
    ) -> "SemiMarkovCRF":
        """Maximise the likelihood of each row's ``spans`` (kind, start, end) given its ``text``.

        Uses iterative parameter mixing (McDonald et al., 2010): each epoch runs one AdaGrad pass
        per shard, then averages the shards' parameters. Use about one shard per thousand examples.
        Spans that are not candidate segments and rows containing a null are ignored.
        """
        ship_library(examples.sparkSession)
        hashed_df = examples.select(
            "text", "spans", F.xxhash64("text", "spans").alias("draw")
        ).dropna()
        shard_id = F.pmod("draw", F.lit(n_shards)).cast("int")
        sharded_df = stage(hashed_df, "examples").repartitionById(n_shards, shard_id)
        model = cls()
        for epoch in range(1, n_epochs + 1):
            model = model._epoch(
                sharded_df.sortWithinPartitions("draw"), step_size / epoch**0.5
            )
        return model

    def _epoch(self, sharded_df: DataFrame, step_size: float) -> "SemiMarkovCRF":
        def train_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            trainer = _AdaGradTrainer(self, step_size)
            n_examples = 0
            for batch in batches:
                n_examples += len(batch)
                for row in batch.to_pylist():
                    trainer.learn(row["text"], [Span(**span) for span in row["spans"]])
            result = {
                "n": [n_examples],
                "parameters": [trainer.model.parameters.tobytes()],
            }
            yield pa.record_batch(result)

        results = (
            sharded_df.mapInArrow(train_partition, "n bigint, parameters binary")
            .where("n > 0")
            .collect()
        )
        if not results:
            return self
        shard_parameters = [
            np.frombuffer(result.parameters, np.float32) for result in results
        ]
        mean = np.average(
            shard_parameters, axis=0, weights=[result.n for result in results]
        )
        return SemiMarkovCRF(mean.astype(np.float32))

    def save(self, spark: SparkSession, path: str) -> None:
        write_json(spark, path, self.parameters.tolist())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SemiMarkovCRF":
        return cls(np.array(read_json(spark, path), np.float32))


def _iter_gold_segments(
    window: TokenWindow,
    columns: Sequence[LatticeColumn],
    labels: dict[tuple[int, int], int],
) -> Iterator[Segment]:
    """Yield the labelled candidates, skipping any that overlap one already yielded."""
    next_token = 0
    for last, column in enumerate(columns):
        for first in column.firsts:
            if first >= next_token and (
                label := labels.get(window.characters(first, last))
            ):
                yield first, last, label
                next_token = last + 1


def _count_transitions(segments: Sequence[Segment], n_tokens: int) -> np.ndarray:
    labels, next_token = [0], 0
    for first, last, label in [*segments, (n_tokens, n_tokens, 0)]:
        labels += [0] * (first - next_token) + [label]
        next_token = last + 1
    counts = np.zeros((N_LABELS, N_LABELS))
    np.add.at(counts, (labels[:-1], labels[1:]), 1)
    return counts


class _AdaGradTrainer:
    """Trains a copy of a model with AdaGrad, taking one step per token window."""

    def __init__(self, start: SemiMarkovCRF, step_size: float) -> None:
        self.model = SemiMarkovCRF(start.parameters.copy())
        self._squares = SemiMarkovCRF(np.full_like(start.parameters, 0.1))
        self._step_size = step_size

    def learn(self, text: str, spans: Sequence[Span]) -> None:
        labels = {(start, end): 1 + KINDS.index(kind) for kind, start, end in spans}
        for window in stretches(text):
            columns = list(window.columns())
            self._step(columns, list(_iter_gold_segments(window, columns, labels)))

    def _step(
        self, columns: Sequence[LatticeColumn], gold_segments: Sequence[Segment]
    ) -> None:
        """Apply one AdaGrad update. The gradient is expected minus observed feature counts."""
        errors, expected_transitions = self.model.marginals(columns)
        if not errors:
            return
        for first, last, label in gold_segments:
            errors[last][columns[last].firsts.index(first), label - 1] -= 1
        features = np.concatenate([columns[last].features for last in errors])
        feature_ids, inverse = np.unique(features, return_inverse=True)
        feature_errors = np.repeat(
            np.concatenate(list(errors.values())), features.shape[1], axis=0
        )
        gradient = np.stack(
            [
                np.bincount(inverse.ravel(), kind_errors)
                for kind_errors in feature_errors.T
            ],
            axis=1,
        )

        self._squares.weights[feature_ids] += gradient**2
        self.model.weights[feature_ids] -= (
            self._step_size * gradient / self._squares.weights[feature_ids] ** 0.5
        )
        gradient = expected_transitions - _count_transitions(
            gold_segments, len(columns)
        )
        self._squares.transitions[:] += gradient**2
        self.model.transitions[:] -= (
            self._step_size * gradient / self._squares.transitions**0.5
        )
