"""A fastText-style toxicity classifier (Joulin, Grave, Bojanowski and Mikolov, 2016).

Each word is represented by itself and its character n-grams. Every such subword has an embedding.
A text's embeddings are averaged over its words and fed to a linear softmax layer. Both layers are
randomly initialised and trained jointly on mini-batches. A misspelling not seen in training still
shares most of its n-grams with the correct word.

Subwords are hashed into buckets, each with a trainable embedding. Toxic content is typically a few
words among hundreds, and unconstrained embeddings would overfit to the rest. So the less
informative a bucket is about the label, the lower its learning rate. Near-duplicates share the
sample weight of one text, or the ordinary words of a heavily duplicated text would appear to be the
most informative.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.llm import corpus
from casewatch.llm.arrays import (
    TokenizedWords,
    chunk_slices,
    enumerate_groups,
    tokenize_lowercase,
    find_run_starts,
    mix_hash_bits,
)
from casewatch.llm.learning import SparseFeatureMatrix, sigmoid
from casewatch.sources.tables import create_local_table

_NGRAM_LENGTHS = (3, 4, 5)
_EMBEDDING_DIM = 16
_BUCKET_BITS = 20
_NUM_BUCKETS = 1 << _BUCKET_BITS
# Smoothing term added to the word count when averaging, so one word can't give an extreme score.
_PADDING_WORDS = 20
_STEPS, _BATCH_TEXTS = 150, 128
# Beyond this many batches, each is reused too rarely to justify the memory for caching it.
_MAX_CACHED_BATCHES = 32
# Initial learning rates for the most informative embedding, the output weights and the bias.
_VECTOR_RATE = 3.0
_OUTPUT_RATE = 0.5
_BIAS_RATE = 1.0
# Each embedding's learning rate is scaled by (evidence / max evidence) raised to this power.
_EVIDENCE_POWER = 0.75
# Fraction of subwords dropped at each step, to simulate misspellings.
_DROPOUT = 0.5
# Expected log-likelihood ratio of a subword that is independent of the label.
_CHANCE_EVIDENCE = 0.5
_NUM_MINHASHES = 15
# Matches the same words as ``tokenize_lowercase``.
_WORD_PATTERN = re.compile(r"[^\W_]+")
_EXAMPLE_DDL = "words array<string>, shares array<float>, sketch array<bigint>"


@dataclass(frozen=True)
class ToxicityModel:
    """Embeddings of the ``buckets`` seen in training, and a softmax layer over non-toxic and toxic.

    Unseen buckets have a zero embedding.
    """

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def log_odds(self) -> tuple[np.ndarray, float]:
        """Return the log-odds of each bucket and of the bias, collapsing the two linear layers."""
        by_bucket = np.zeros(_NUM_BUCKETS, np.float32)
        by_bucket[self.buckets] = self.embeddings @ _class_difference(self.output)
        return by_bucket, float(_class_difference(self.bias))


class MiniBatch:
    """A batch of training examples, and the ``rows`` of the embedding table that they use.

    The text-by-subword matrix is stored as two smaller factors: text-by-word and word-by-subword.
    """

    def __init__(self, examples: pa.Table, buckets: np.ndarray):
        self.toxic = examples["toxic"].to_numpy()
        self.weights = examples["weight"].to_numpy()
        words, term_freqs = (
            examples[name].combine_chunks() for name in ("words", "shares")
        )
        encoded_words = words.flatten().dictionary_encode()
        coo_arrays = (
            words.value_parent_indices().cast(pa.int32()),
            encoded_words.indices,
            term_freqs.flatten(),
        )
        self._texts = SparseFeatureMatrix(
            *(column.to_numpy() for column in coo_arrays), len(examples)
        )
        word_indices, subword_buckets = _hash_subwords(
            tokenize_lowercase(encoded_words.dictionary.cast(pa.binary()).to_pylist())
        )
        encoded_buckets = pa.array(subword_buckets).dictionary_encode()
        self.rows = np.searchsorted(
            buckets, encoded_buckets.dictionary.to_numpy()
        ).astype(np.int32)
        self._spellings = SparseFeatureMatrix(
            word_indices.astype(np.int32),
            encoded_buckets.indices.to_numpy(),
            1.0,
            len(encoded_words.dictionary),
        )

    def gradients(
        self,
        embeddings: np.ndarray,
        output: np.ndarray,
        bias: np.ndarray,
        keep_mask: np.ndarray,
    ) -> tuple[float, list[np.ndarray]]:
        """Return the cross-entropy loss and its gradients for the embeddings, output and bias.

        Only the embeddings selected by ``keep_mask`` contribute. Averaging and the output
        projection are both linear, so they are applied in the cheaper order.
        """
        word_logits = map(self._spellings.times, output.T @ embeddings.T * keep_mask)
        logits = np.column_stack(list(map(self._texts.times, word_logits))) + bias
        log_probs = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
        targets = np.eye(2)[self.toxic]
        logit_grads = (np.exp(log_probs) - targets) * self.weights[:, None]
        row_grads = np.array(
            [self._spread(text_grads) * keep_mask for text_grads in logit_grads.T],
            embeddings.dtype,
        ).T
        loss = -self.weights @ (targets * log_probs).sum(axis=1)
        return loss, [
            row_grads @ output.T,
            embeddings.T @ row_grads,
            logit_grads.sum(axis=0),
        ]

    def _spread(self, text_grads: np.ndarray) -> np.ndarray:
        word_grads = self._texts.transposed_times(text_grads, self._spellings.n_rows)
        return self._spellings.transposed_times(word_grads, len(self.rows))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 16_000,
    max_bytes: int = 32 << 20,
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Uses at most ``max_examples`` examples and ``max_bytes`` of text, with each class limited to half
    of each budget. Texts are never truncated, and null labels are skipped. Duplicate texts count
    once, as toxic if any copy is. Unless both classes have examples, every text scores below 0.5.
    """
    examples = _limit_to_byte_budget(
        corpus.materialize(_build_examples(docs, labels, max_examples)), max_bytes // 2
    )
    features = corpus.with_computed_columns(
        examples, _extract_features, [F.col("text")], _EXAMPLE_DDL
    )
    table = features.drop("text").toArrow().sort_by("key")
    signatures = (
        table["sketch"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_MINHASHES)
    )
    weights = 1 / _count_near_duplicates(signatures, table["toxic"].to_numpy())
    buckets, evidence = _compute_bucket_evidence(
        _compute_bucket_class_weights(examples, table["key"].to_numpy(), weights)
    )
    return ToxicityModel(buckets, *_train(table, weights, buckets, evidence))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, computed from the text alone, and ``predicted``, 1 when ``score >= 0.5``.

    A text with no known subwords, such as an empty one, gets a low score from the bias alone.
    """
    score_batch = partial(_score_texts, *model.log_odds())
    scored = corpus.with_computed_columns(
        docs, score_batch, [corpus.text_bytes()], "score double"
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _score_texts(
    by_bucket: np.ndarray, bias: float, texts: list[bytes]
) -> Iterator[tuple[float]]:
    for chunk in chunk_slices(texts):
        words = tokenize_lowercase(texts[chunk])
        text_indices, buckets = _hash_subwords(words)
        log_odds_sums = np.bincount(text_indices, by_bucket[buckets], len(words.counts))
        yield from zip(
            sigmoid(log_odds_sums / (words.counts + _PADDING_WORDS) + bias).tolist(),
            strict=True,
        )


def _build_examples(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    distinct_labels = labels.select("doc_id", F.col("toxic").cast("int")).distinct()
    sampled_labels = corpus.union(
        distinct_labels.filter(F.col("toxic") == toxic)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples // 2)
        for toxic in (0, 1)
    )
    texts = docs.select("doc_id", corpus.text_bytes().alias("text"))
    labelled = texts.join(F.broadcast(sampled_labels), "doc_id")
    deduplicated = labelled.groupBy("text").agg(F.max("toxic").alias("toxic"))
    return deduplicated.withColumn("key", F.xxhash64("text"))


def _limit_to_byte_budget(examples: DataFrame, max_bytes_per_class: int) -> DataFrame:
    """Greedily select, in hash order, the examples that fit within their class's byte budget."""
    used_bytes, selected_keys = Counter(), []
    for key, toxic, size in sorted(
        examples.select("key", "toxic", F.length("text")).collect()
    ):
        if used_bytes[toxic] + size <= max_bytes_per_class:
            used_bytes[toxic] += size
            selected_keys.append((key,))
    keys = create_local_table(examples.sparkSession, selected_keys, "key bigint")
    return examples.join(F.broadcast(keys), "key")


def _extract_features(texts: list[bytes]) -> Iterator[tuple]:
    """Yield each text's distinct words, smoothed term frequencies and trigram MinHash signature."""
    salts = mix_hash_bits(np.arange(1, _NUM_MINHASHES + 1, dtype=np.uint64))
    for text in texts:
        counts = Counter(_WORD_PATTERN.findall(text.decode(errors="replace").lower()))
        term_freqs = np.array(list(counts.values()), np.float32) / (
            counts.total() + _PADDING_WORDS
        )
        hashes = np.pad(tokenize_lowercase([text]).hashes, 2)
        trigrams = mix_hash_bits(mix_hash_bits(hashes[:-2]) + hashes[1:-1]) + hashes[2:]
        yield list(counts), term_freqs, mix_hash_bits(trigrams ^ salts[:, None]).min(
            axis=1
        ).view(np.int64)


def _count_near_duplicates(signatures: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Estimate each text's number of near-duplicates with the same label, including itself."""
    collision_counts = []
    for hashes in signatures.T:
        _, group_ids, group_sizes = np.unique(
            hashes ^ toxic, return_inverse=True, return_counts=True
        )
        collision_counts.append(group_sizes[group_ids])
    return np.median(collision_counts, axis=0)


def _compute_bucket_class_weights(
    examples: DataFrame, keys: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the total weight of the non-toxic and of the toxic texts containing each bucket."""
    count_partition = partial(_count_subwords, keys, weights)
    partial_sums = corpus.map_partitions(
        examples, count_partition, "cell bigint, weight double"
    )
    # Safe to collect: the number of hash buckets bounds the row count.
    totals = partial_sums.groupBy("cell").agg(F.sum("weight").alias("weight")).toArrow()
    class_weights = np.zeros(2 * _NUM_BUCKETS)
    class_weights[totals["cell"].to_numpy()] = totals["weight"].to_numpy()
    return class_weights.reshape(-1, 2)


def _count_subwords(
    keys: np.ndarray, weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    class_weights = np.zeros(2 * _NUM_BUCKETS)
    for batch in batches:
        texts = batch["text"].to_pylist()
        toxic = batch["toxic"].to_numpy()
        batch_weights = weights[np.searchsorted(keys, batch["key"].to_numpy())]
        for chunk in chunk_slices(texts):
            text_indices, buckets = _hash_subwords(tokenize_lowercase(texts[chunk]))
            pairs = np.sort(text_indices << _BUCKET_BITS | buckets)
            text_indices, buckets = np.divmod(
                pairs[find_run_starts(pairs)], _NUM_BUCKETS
            )
            np.add.at(
                class_weights,
                2 * buckets + toxic[chunk][text_indices],
                batch_weights[chunk][text_indices],
            )
    nonzero_cells = np.flatnonzero(class_weights)
    yield pa.record_batch(
        {"cell": nonzero_cells, "weight": class_weights[nonzero_cells]}
    )


def _compute_bucket_evidence(
    class_weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the observed buckets and each one's log-likelihood ratio as evidence of toxicity.

    Each bucket is compared with its class's total over all buckets, so that longer texts in one
    class don't make ordinary words look informative. Non-toxic words don't cancel out toxic ones,
    so their evidence is capped at chance level.
    """
    buckets = np.flatnonzero(class_weights.any(axis=1))
    totals = class_weights.sum(axis=0)
    observed = class_weights[buckets]
    log_ratio = (
        _log_likelihood(observed)
        + _log_likelihood(totals - observed)
        - _log_likelihood(totals)
    )
    indicates_toxic = observed[:, 1] * totals[0] > observed[:, 0] * totals[1]
    return buckets, np.clip(
        log_ratio, 1e-6, np.where(indicates_toxic, np.inf, _CHANCE_EVIDENCE)
    )


def _log_likelihood(class_counts: np.ndarray) -> np.ndarray:
    class_counts = np.maximum(class_counts, 1e-12)
    return np.vecdot(
        class_counts, np.log(class_counts / class_counts.sum(axis=-1, keepdims=True))
    )


def _hash_subwords(words: TokenizedWords) -> tuple[np.ndarray, np.ndarray]:
    """Return each subword's text index and bucket. Words include a boundary marker at each end."""
    starts = words.starts - 1
    lengths = words.ends - words.starts + 2
    text_indices = [words.owners]
    hashes = [words.rolling.spans(starts, starts + lengths)]
    for n in _NGRAM_LENGTHS:
        word_indices, offsets = enumerate_groups(
            np.where(lengths > n, lengths - n + 1, 0)
        )
        text_indices.append(words.owners[word_indices])
        hashes.append(
            words.rolling.spans(
                ngram_starts := starts[word_indices] + offsets, ngram_starts + n
            )
        )
    return np.concatenate(text_indices), (
        np.concatenate(hashes) >> (64 - _BUCKET_BITS)
    ).view(np.int64)


def _class_difference(class_values: np.ndarray) -> np.ndarray:
    """Return toxic minus non-toxic, since a two-class softmax depends only on this difference."""
    return class_values[..., 1] - class_values[..., 0]


def _train(
    examples: pa.Table, weights: np.ndarray, buckets: np.ndarray, evidence: np.ndarray
) -> list[np.ndarray]:
    """Minimise cross-entropy and return the embeddings, output weights and bias.

    Each step updates the softmax layer and only the embeddings its batch uses. Learning rates
    follow row-wise AdaGrad, with one sum of squared gradients per embedding.
    """
    rng = np.random.default_rng(0)
    toxic = examples["toxic"].to_numpy()
    embeddings = rng.standard_normal((len(buckets), _EMBEDDING_DIM), np.float32)
    output = rng.standard_normal((_EMBEDDING_DIM, 2), np.float32)
    if not len(buckets) or toxic.min() == toxic.max():
        return [0 * embeddings, output, np.array([1.0, -1.0])]
    bias = np.log(np.bincount(toxic, weights))
    learning_rates = (
        _VECTOR_RATE * (evidence / evidence.max()).astype(np.float32) ** _EVIDENCE_POWER
    )
    # Initialise embeddings far smaller than their first update, so barely trained ones add no noise.
    embeddings *= learning_rates[:, None] / 3000
    n_batches = -(-len(examples) // _BATCH_TEXTS)
    stratified_order = np.lexsort((weights, toxic))
    examples = examples.append_column("weight", [weights * n_batches / weights.sum()])

    @lru_cache(maxsize=n_batches if n_batches <= _MAX_CACHED_BATCHES else 0)
    def get_batch(batch_index: int) -> MiniBatch:
        return MiniBatch(
            examples.take(stratified_order[batch_index::n_batches]), buckets
        )

    embedding_sq_grads = np.full(len(buckets), 1e-20, np.float32)
    softmax_sq_grads = np.full(2, 1e-20)
    for step in range(max(_STEPS, n_batches)):
        batch = get_batch(step % n_batches)
        batch_embeddings = embeddings.take(batch.rows, axis=0)
        keep_mask = rng.random(len(batch_embeddings), np.float32) >= _DROPOUT
        _, (embedding_grad, output_grad, bias_grad) = batch.gradients(
            batch_embeddings, output, bias, keep_mask
        )
        embedding_sq_grads[batch.rows] += np.einsum(
            "ij,ij->i", embedding_grad, embedding_grad
        )
        softmax_sq_grads += np.vdot(output_grad, output_grad), np.vdot(
            bias_grad, bias_grad
        )
        embedding_grad *= (
            learning_rates[batch.rows] / np.sqrt(embedding_sq_grads[batch.rows])
        )[:, None]
        embeddings[batch.rows] = np.subtract(
            batch_embeddings, embedding_grad, out=batch_embeddings
        )
        output -= _OUTPUT_RATE / np.sqrt(softmax_sq_grads[0]) * output_grad
        bias -= _BIAS_RATE / np.sqrt(softmax_sq_grads[1]) * bias_grad
    return [embeddings, output, bias]
