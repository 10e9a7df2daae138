"""Score documents by masked pseudo-likelihood (Salazar et al., 2020).

Each token is masked in turn and predicted from its left and right context, and the resulting
log-probabilities are summed. Tokens are lowercased words split on ASCII whitespace.

The model is trained on the whole corpus by parameter mixing: at each step, every partition trains a
replica on its own documents and the replicas are averaged. The network predicts the most frequent
words plus one out-of-vocabulary (OOV) class, which keeps it at about 10 MB. In context windows, OOV
words are distinguished by hash. Within the OOV class, a word's probability is proportional to its
count. The word count table covers the entire corpus, so it stays distributed and is joined to each
document's OOV words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.llm.batches import count_hashes, segment_ids, slices, split_words
from arpent.llm.frames import map_text_batches
from arpent.llm.window_network import (
    EMBEDDING_SIZE,
    N_TOKENS,
    ContextWindows,
    WindowNetwork,
    embedding_ids,
    initial_weights,
    weight_rows,
)
from arpent.scratch import materialize

_TRAINING_BATCH, _SCORING_BATCH = 512, 1024
_PREDICTION_SCHEMA = (
    "n_tokens long, log_likelihood double, rare array<struct<hash: long, uses: long>>"
)
_WEIGHT_DELTA_SCHEMA = "row long, change array<float>, n long"
# Log values are shuffled as fixed-point integers so that their sum is independent of row order.
_LOG_LIKELIHOOD_SCALE = 2**24


@dataclass(frozen=True)
class Predictor:
    """The vocabulary and network weights sent to every task.

    Token ``i + 1`` is the word ``word_hashes[i]``. Token 0 is the OOV token; its count is the total
    count of all OOV words, plus one to account for words not seen in the corpus.
    """

    word_hashes: np.ndarray
    token_counts: np.ndarray
    weights: np.ndarray

    @cached_property
    def _vocabulary(self) -> pd.Index:
        return pd.Index(self.word_hashes)

    @cached_property
    def _network(self) -> WindowNetwork:
        return WindowNetwork(self.weights, self.token_counts)

    def tokenise(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token id, hash and text index of every word in ``texts``, in order."""
        words = split_words(pc.utf8_lower(texts))
        hashes = words.hashes().view(np.int64)
        return (
            self._vocabulary.get_indexer(hashes) + 1,
            hashes,
            segment_ids(words.bounds),
        )

    def score(self, texts: pa.Array) -> list:
        """Return the token count, summed log-probability and OOV word counts for each text.

        The sum treats each OOV word as having a corpus count of 1.
        """
        tokens, hashes, text_ids = self.tokenise(texts)
        contexts = ContextWindows(embedding_ids(tokens, hashes), text_ids)
        is_oov = tokens == 0
        log_probs = np.where(is_oov, -np.log(self.token_counts[0]), 0)
        for start in range(0, len(tokens), _SCORING_BATCH):
            batch = slice(start, start + _SCORING_BATCH)
            log_probs[batch] += self._network.log_probabilities(
                contexts[batch], tokens[batch]
            )
        return [
            np.bincount(text_ids, minlength=len(texts)),
            np.bincount(text_ids, log_probs, len(texts)).astype(np.float64),
            _count_hashes_per_text(hashes[is_oov], text_ids[is_oov], len(texts)),
        ]


@dataclass(frozen=True)
class MaskedModel:
    """A trained predictor and the materialized ``(hash, n)`` word counts of its corpus."""

    predictor: Predictor
    word_counts: DataFrame


def fit_masked_model(
    docs: DataFrame,
    epochs: int = 1,
    steps_per_epoch: int = 4,
    mask_rate: float = 0.15,
    learning_rate: float = 0.1,
    seed: int = 0,
) -> MaskedModel:
    """Train on ``text``, masking a ``mask_rate`` fraction of the corpus's tokens in each epoch.

    Each document is assigned to one step per epoch by text hash. Duplicate rows count once per
    occurrence. Training is deterministic given the same rows and partitioning.
    """
    texts = docs.select(F.col("text").cast("string"))
    word_counts = _count_words(texts)
    predictor = Predictor(*_build_vocabulary(word_counts), initial_weights(seed))
    for epoch in range(epochs):
        assigned_step = F.pmod(F.xxhash64("text", F.lit(epoch)), F.lit(steps_per_epoch))
        for step in range(steps_per_epoch):
            step_texts = texts.where(assigned_step == step)
            predictor = _train_and_average(
                step_texts, predictor, mask_rate, learning_rate, (seed, epoch)
            )
    return MaskedModel(predictor, word_counts)


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Return ``doc_id, n_tokens, log_likelihood`` (summed natural log) and ``perplexity`` per row.

    Scores depend only on the row's text, so ids may be null or duplicated. Unseen words are scored
    as if their corpus count were 1. A text that is null or has no words gets zero tokens, a
    log-likelihood of 0 and a null perplexity. Text is never materialized or shuffled.
    """
    predictions = map_text_batches(
        docs.select("doc_id", "text"), model.predictor.score, _PREDICTION_SCHEMA
    )
    scores = materialize(
        predictions.drop("text").withColumn("row", F.monotonically_increasing_id())
    )
    log_count = (
        F.rint(F.log("n") * _LOG_LIKELIHOOD_SCALE).cast("long").alias("log_count")
    )
    oov_corrections = (
        scores.select("row", F.inline("rare"))
        .join(model.word_counts.where("n > 1").select("hash", log_count), "hash")
        .groupBy("row")
        .agg(
            (F.sum(F.col("uses") * F.col("log_count")) / _LOG_LIKELIHOOD_SCALE).alias(
                "gain"
            )
        )
    )
    log_likelihood = F.col("log_likelihood") + F.coalesce("gain", F.lit(0.0))
    return (
        scores.join(oov_corrections, "row", "left")
        .select("doc_id", "n_tokens", log_likelihood.alias("log_likelihood"))
        .withColumn("perplexity", F.exp(-F.try_divide("log_likelihood", "n_tokens")))
    )


def _count_hashes_per_text(
    hashes: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> pa.Array:
    """Return each text's distinct hashes with their occurrence counts (``uses``)."""
    order = np.lexsort((hashes, text_ids))
    hashes, text_ids = hashes[order], text_ids[order]
    run_starts = np.flatnonzero(
        np.diff(hashes, prepend=0) | np.diff(text_ids, prepend=-1)
    )
    counts = np.diff(run_starts, append=len(hashes))
    entries = pa.StructArray.from_arrays([hashes[run_starts], counts], ["hash", "uses"])
    offsets = np.searchsorted(text_ids[run_starts], np.arange(n_texts + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), entries)


def _count_words(texts: DataFrame) -> DataFrame:
    """Materialize the occurrence count ``n`` for each word ``hash``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = (
                split_words(pc.utf8_lower(chunk)).hashes()
                for chunk in slices(batch["text"])
            )
            yield pa.record_batch(count_hashes(hashes))

    partial_counts = texts.mapInArrow(count_partition, "hash long, n long")
    return materialize(partial_counts.groupBy("hash").agg(F.sum("n").alias("n")))


def _build_vocabulary(word_counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the in-vocabulary words and the count of every token."""
    histogram = (
        word_counts.groupBy(F.length(F.bin("n")))
        .agg(F.count("*"), F.sum("n"))
        .collect()
    )
    n_words = n_tokens = min_count = 0
    for n_bits, bucket_words, bucket_tokens in sorted(histogram, reverse=True):
        min_count = 2 ** (n_bits - 1) if n_words < N_TOKENS else min_count
        n_words = n_words + bucket_words
        n_tokens = n_tokens + bucket_tokens
    # Without this filter, every partition would send its own top words to a single task.
    candidates = word_counts.where(F.col("n") >= min_count)
    top_words = candidates.orderBy(F.desc("n"), "hash").limit(N_TOKENS - 1).toArrow()

    token_counts = np.zeros(N_TOKENS)
    token_counts[1 : len(top_words) + 1] = top_words["n"].to_numpy()
    token_counts[0] = n_tokens - token_counts.sum() + 1
    return top_words["hash"].to_numpy(), token_counts


def _train_and_average(
    texts: DataFrame,
    predictor: Predictor,
    mask_rate: float,
    learning_rate: float,
    seed: tuple[int, ...],
) -> Predictor:
    """Train one replica per partition and average the replicas, weighted by masked token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = WindowNetwork(predictor.weights.copy(), predictor.token_counts)
        n_masked = 0
        for chunk in (chunk for batch in batches for chunk in slices(batch["text"])):
            tokens, hashes, text_ids = predictor.tokenise(chunk)
            contexts = ContextWindows(embedding_ids(tokens, hashes), text_ids)
            # Seed from the data so that a retried task samples the same masks.
            rng = np.random.default_rng([*seed, len(tokens), tokens.sum()])
            masked = rng.permutation(
                np.flatnonzero(rng.random(len(tokens)) < mask_rate)
            )
            for start in range(0, len(masked), _TRAINING_BATCH):
                positions = masked[start : start + _TRAINING_BATCH]
                network.train(contexts[positions], tokens[positions], learning_rate)
            n_masked += len(masked)
        delta = weight_rows(network.weights - predictor.weights)
        row_ids = np.flatnonzero(delta.any(axis=1))
        offsets = np.arange(len(row_ids) + 1, dtype=np.int32) * EMBEDDING_SIZE
        row_deltas = pa.ListArray.from_arrays(offsets, delta[row_ids].ravel())
        yield pa.record_batch(
            {"row": row_ids, "change": row_deltas, "n": np.full(len(row_ids), n_masked)}
        )
        # Sentinel row -1 totals the masked tokens of all replicas, whichever rows they updated.
        zero_delta = pa.array([[0] * EMBEDDING_SIZE], row_deltas.type)
        yield pa.record_batch({"row": [-1], "change": zero_delta, "n": [n_masked]})

    # A replica emits each row once, so map-side aggregation would only widen the shuffled rows.
    deltas = texts.mapInArrow(train_partition, _WEIGHT_DELTA_SCHEMA).repartition("row")
    weighted_sums = F.array(
        *(F.sum(F.col("change")[k] * F.col("n")) for k in range(EMBEDDING_SIZE))
    )
    totals = (
        deltas.groupBy("row")
        .agg(weighted_sums.alias("change"), F.sum("n").alias("n"))
        .toArrow()
    )
    n_masked = totals["n"].to_numpy().max(initial=1)
    totals = totals.filter(pc.field("row") >= 0)
    total_delta = weight_rows(pc.list_flatten(totals["change"]).to_numpy())
    weights = predictor.weights.copy()
    weight_rows(weights)[totals["row"].to_numpy()] += total_delta / n_masked
    return replace(predictor, weights=weights)
