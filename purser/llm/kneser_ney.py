"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998), without pruning.

Each text is tokenized into a start token, its ASCII-lowercased words, and an end token. Every
n-gram is stored in ``hash_arrays`` with its count. Below the highest order it also has an adjusted
count (the number of distinct preceding words) and context statistics: the sum of its continuations'
adjusted counts, and how many of those counts are 1, 2 and 3 or more.

Orders are counted from highest to lowest, in one pass each. Each occurrence of an n-gram with total
count ``c`` contributes ``1 / c`` to the shorter n-grams within it, so each distinct n-gram
contributes 1 in total. Every statistic is therefore a plain sum: no words are shuffled, and no task
has to collect the continuations of a frequent context.

The model is about as large as its training text. Scoring needs no shuffle if every worker can
memory-map the whole model. Otherwise, n-grams are routed to the workers that map their shards.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from purser.llm import hash_arrays
from purser.llm.columns import text_or_empty, with_struct_fields
from purser.llm.hash_arrays import HashArrays
from purser.llm.routing import LookupFn, with_routed_measures
from purser.llm.workers import (
    offsets_of,
    positions_in_runs,
    ship_library,
    slice_text_batches,
)
from purser.session import session_defaults
from purser.sources.files import qualify_path, read_json, require_absent, write_json

# Words never contain spaces, so they cannot be confused with the start and end tokens.
_START, _END = (xxhash.xxh3_64_intdigest(token) for token in (b" start", b" end"))
_TEXT_BYTES_PER_SHARD = 12 * 2**20

MAX_MAPPED_BYTES = 8 * 2**30

# Without this, each order's shuffle files stay on the executors until they are garbage collected.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_SHARD_SUMMARY_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "file": pa.string(),
        "n_bytes": pa.int64(),
        "n_occurrences": pa.int64(),
        "adjusted_total": pa.int64(),
        "counts_of_counts": pa.list_(pa.int64()),
    }
)
_SCORES_SCHEMA = pa.schema(
    {
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "unigram_score": pa.float64(),
        "score": pa.float64(),
    }
)


class _Tokens:
    """The concatenated tokens of a batch of texts, including start and end tokens."""

    def __init__(self, texts: pa.Array) -> None:
        token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        flat_tokens = token_lists.flatten()
        is_word = pc.binary_length(flat_tokens).to_numpy() > 0
        encoded = flat_tokens.cast(pa.large_binary()).dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)

        lengths = np.diff(offsets_of(is_word)[token_lists.offsets.to_numpy()]) + 2
        self.offsets = offsets_of(lengths)
        self.places = positions_in_runs(lengths)
        is_inner = self.places > 0
        is_inner[self.offsets[1:] - 1] = False
        self._hashes = np.where(self.places == 0, np.uint64(_START), np.uint64(_END))
        self._hashes[is_inner] = word_hashes[encoded.indices.to_numpy()[is_word]]

    def ngrams(self, max_order: int) -> list[np.ndarray]:
        """Return, for each order, the hash of the n-gram ending at each token.

        N-grams that would begin before the start token are never counted, so lookups miss them.
        """
        hashes_by_order = [self._hashes]
        while len(hashes_by_order) < max_order:
            hashes_by_order.append(
                hash_arrays.combine_hashes(
                    np.roll(hashes_by_order[-1], 1), self._hashes
                )
            )
        return hashes_by_order

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values by text, excluding the start token, which is never predicted."""
        return np.add.reduceat(np.where(self.places > 0, values, 0), self.offsets[:-1])


@dataclass(frozen=True)
class _NgramLevel:
    """Metadata for one n-gram order. ``counts_of_counts`` covers adjusted counts 1 to 4 and 5+."""

    order: int
    is_highest: bool
    files: list[str | None]
    n_bytes: int
    n_occurrences: int
    adjusted_total: int
    counts_of_counts: list[int]

    def table(self, path: str) -> HashArrays:
        return HashArrays(
            f"{path}/order-{self.order}", self.files, 1 if self.is_highest else 6
        )

    def discounts(self) -> np.ndarray:
        """Return the discounts for adjusted counts of 0, 1, 2 and 3 or more.

        Fall back to half the count when there is too little data for a valid estimate.
        """
        n = [0, *self.counts_of_counts]
        discounts = np.arange(4) / 2
        for count in (1, 2, 3):
            if n[1] and n[count]:
                estimate = (
                    count
                    - (count + 1) * n[1] / (n[1] + 2 * n[2]) * n[count + 1] / n[count]
                )
                if 0 < estimate < count:
                    discounts[count] = estimate
        return discounts


def _get_adjusted_counts(sums: np.ndarray) -> np.ndarray:
    """Return adjusted counts, or raw counts for the highest order, which stores only those."""
    return sums[min(1, len(sums) - 1)]


def _unpack_statistics(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return counts, adjusted counts and, below the highest order, the four context statistics."""
    return sums[0], _get_adjusted_counts(sums), sums[2:]


def _compute_ngram_contributions(
    tokens: _Tokens, order: int, path: str, higher_level: _NgramLevel | None
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the n-gram hashes of one order and each occurrence's contribution to their sums."""
    ngrams = tokens.ngrams(order + bool(higher_level))
    is_complete = tokens.places >= order - 1
    is_predicted = tokens.places > 0
    columns = [is_predicted[is_complete]]
    if higher_level:
        count, adjusted, _ = _unpack_statistics(
            higher_level.table(path).lookup(ngrams[order])
        )
        has_predecessor = tokens.places >= order
        weight = has_predecessor / np.maximum(count, 1)
        # Nothing precedes the start token, so n-grams that begin with it keep their raw counts.
        columns.append(np.where(has_predecessor, weight, is_predicted)[is_complete])
        # Shift by one: an n-gram is the context of the (n + 1)-gram ending at the next token.
        weight, adjusted = (
            np.roll(weight, -1)[is_complete],
            np.roll(adjusted, -1)[is_complete],
        )
        columns += [
            weight * stat
            for stat in (adjusted, adjusted == 1, adjusted == 2, adjusted > 2)
        ]
    return ngrams[order - 1][is_complete], columns


def _count_ngrams(
    texts: DataFrame,
    path: str,
    order: int,
    higher_level: _NgramLevel | None,
    n_shards: int,
) -> _NgramLevel:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_text_batches(batch["text"]):
                ngrams, columns = _compute_ngram_contributions(
                    _Tokens(batch["text"][chunk]), order, path, higher_level
                )
                yield hash_arrays.compute_partial_sums(ngrams, columns, n_shards)

    def merge_and_write_shard(blocks: pa.Table) -> pa.Table:
        shard = blocks["shard"][0].as_py()
        fingerprints, sums = hash_arrays.merge_partial_sums(blocks)
        adjusted = _get_adjusted_counts(sums.T).astype(np.int64)
        filename, n_bytes = hash_arrays.write_shard(
            f"{path}/order-{order}", shard, fingerprints, sums
        )
        summary = {
            "shard": shard,
            "file": filename,
            "n_bytes": n_bytes,
            "n_occurrences": int(sums[:, 0].sum()),
            "adjusted_total": int(adjusted.sum()),
            "counts_of_counts": np.bincount(np.minimum(adjusted, 5), minlength=6)[
                1:
            ].tolist(),
        }
        return pa.Table.from_pylist([summary], _SHARD_SUMMARY_SCHEMA)

    blocks = texts.mapInArrow(
        count_partition, hash_arrays.BLOCKS_SCHEMA
    ).repartitionById(n_shards, "shard")
    with session_defaults(texts.sparkSession, _SHUFFLE_CLEANUP_CONF):
        summaries = blocks.groupBy("shard").applyInArrow(
            merge_and_write_shard, from_arrow_schema(_SHARD_SUMMARY_SCHEMA)
        )
        shards = summaries.collect()
    files = {shard.shard: shard.file for shard in shards}
    return _NgramLevel(
        order=order,
        is_highest=higher_level is None,
        files=[files.get(shard_id) for shard_id in range(n_shards)],
        n_bytes=sum(shard.n_bytes for shard in shards),
        n_occurrences=sum(shard.n_occurrences for shard in shards),
        adjusted_total=sum(shard.adjusted_total for shard in shards),
        counts_of_counts=[
            sum(shard.counts_of_counts[i] for shard in shards) for i in range(5)
        ],
    )


@dataclass(frozen=True)
class LanguageModel:
    """An n-gram model stored in a directory accessible to both Spark and ``pyarrow.fs``."""

    path: str
    levels: Sequence[_NgramLevel]

    @classmethod
    def train(
        cls, docs: DataFrame, path: str, *, order: int = 3, n_shards: int | None = None
    ) -> "LanguageModel":
        """Train on all texts, including duplicates, and write the model to a new directory.

        ``n_shards`` defaults to a value based on the input size and does not affect scores. A model
        trained on no documents has only the unknown word, so every text gets probability 1.
        """
        if order < 1 or not 1 <= (n_shards or 1) <= hash_arrays.MAX_SHARDS:
            raise ValueError(
                f"there must be an order, and 1 to {hash_arrays.MAX_SHARDS} shards"
            )
        spark = docs.sparkSession
        require_absent(spark, path)
        ship_library(spark)
        path = qualify_path(spark, path)
        texts = docs.select(text_or_empty().alias("text"))
        if not n_shards:
            n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
            n_shards = min(
                math.ceil(n_bytes / _TEXT_BYTES_PER_SHARD), hash_arrays.MAX_SHARDS
            )
        levels: list[_NgramLevel] = []
        for level_order in range(order, 0, -1):
            levels.insert(
                0,
                _count_ngrams(
                    texts, path, level_order, next(iter(levels), None), n_shards
                ),
            )
        write_json(spark, f"{path}/model.json", [asdict(level) for level in levels])
        return cls(path, levels)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        levels = [
            _NgramLevel(**level) for level in read_json(spark, f"{path}/model.json")
        ]
        return cls(qualify_path(spark, path), levels)

    @property
    def n_bytes(self) -> int:
        return sum(level.n_bytes for level in self.levels)

    @property
    def n_training_tokens(self) -> int:
        return self.levels[0].n_occurrences

    @property
    def vocabulary_size(self) -> int:
        """The number of distinct training tokens, including the end token."""
        return sum(self.levels[0].counts_of_counts)

    def _probabilities(
        self, tokens: _Tokens, lookup_fns: Sequence[LookupFn]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's probability given its context, and its training count."""
        probability = np.full(len(tokens.places), 1 / (self.vocabulary_size + 1))
        n1, n2, *n3_plus = self.levels[0].counts_of_counts
        total = self.levels[0].adjusted_total
        backoff_mass = self.levels[0].discounts()[1:] @ [n1, n2, sum(n3_plus)]
        for level, lookup_fn, ngrams in zip(
            self.levels, lookup_fns, tokens.ngrams(len(self.levels))
        ):
            count, adjusted, context = _unpack_statistics(lookup_fn(ngrams))
            discounted = (
                adjusted - level.discounts()[np.minimum(adjusted, 3).astype(np.intp)]
            )
            np.divide(
                discounted + backoff_mass * probability,
                total,
                out=probability,
                where=total > 0,
            )
            if level.order == 1:
                word_counts = count.copy()
            if not level.is_highest:
                total = np.roll(context[0], 1)
                discount_terms = zip(
                    self.levels[level.order].discounts()[1:], context[1:]
                )
                backoff_mass = np.roll(
                    sum(discount * n for discount, n in discount_terms), 1
                )
        return probability, word_counts

    def _ngrams(self, texts: pa.Array) -> list[np.ndarray]:
        return _Tokens(texts).ngrams(len(self.levels))

    def _score_texts(
        self, texts: pa.Array, lookup_fns: Sequence[LookupFn]
    ) -> pa.StructArray:
        tokens = _Tokens(texts)
        probability, counts = self._probabilities(tokens, lookup_fns)
        unigram_probability = (counts + 1) / (
            self.n_training_tokens + self.vocabulary_size + 1
        )
        token_metrics = (
            1,
            counts > 0,
            np.log10(unigram_probability),
            np.log10(probability),
        )
        return pa.StructArray.from_arrays(
            list(map(tokens.sum_by_text, token_metrics)), _SCORES_SCHEMA.names
        )

    def score(
        self, docs: DataFrame, *, max_mapped_bytes: int = MAX_MAPPED_BYTES
    ) -> DataFrame:
        """Add each text's total log10 probability (``score``) and per-token ``perplexity``.

        Also add ``n_tokens`` (words plus the end token), ``n_known`` (tokens seen in training) and
        ``unigram_score`` (a unigram baseline with add-one smoothing). A null or empty text is
        scored as just the end token. Each row's score depends only on its own text.

        A model of up to ``max_mapped_bytes`` is fully memory-mapped on every executor. For larger
        models, each executor maps some shards and serves lookups for them. The scores are the same.
        """
        tables = [level.table(self.path) for level in self.levels]

        def score_batch(texts: pa.Array) -> pa.Array:
            lookup_fns = [table.lookup for table in tables]
            results = [
                self._score_texts(texts[chunk], lookup_fns)
                for chunk in slice_text_batches(texts)
            ]
            return pa.concat_arrays(results)

        ship_library(docs.sparkSession)
        if self.n_bytes <= max_mapped_bytes:
            scores = F.arrow_udf(score_batch, from_arrow_schema(_SCORES_SCHEMA))(
                text_or_empty()
            )
            scored = with_struct_fields(docs, scores)
        else:
            scored = with_routed_measures(
                docs, tables, self._ngrams, self._score_texts, _SCORES_SCHEMA
            )
        return scored.withColumn(
            "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
        )
