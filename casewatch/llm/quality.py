"""A weakly supervised document quality classifier that needs no manual labels.

Overlapping labelling functions vote on every document. A label model estimates their accuracies
from the votes over the whole corpus, and its posteriors train a linear scorer on hashed words and
word shapes. The scorer makes the final prediction, so it also covers texts on which the labelling
functions abstain.

A very long token is weighted by the number of typical words that would fit in it. It lowers the
score unless the scorer learns otherwise, as it does for prose in scripts written without spaces.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.llm import corpus
from casewatch.llm.arrays import (
    TokenizedWords,
    chunk_slices,
    find_run_starts,
    mix_hash_bits,
)
from casewatch.llm.label_model import LabelModel, fit_label_model
from casewatch.llm.learning import BAG_DDL, SparseFeatureMatrix, minimize, sigmoid

LOWER, UPPER, DIGIT, STOP, PAUSE, SHOUT, SYMBOL, LONG = (1 << bit for bit in range(8))
_PUNCTUATION_CLASSES = {
    **dict.fromkeys(".?¿…。？।", STOP),
    **dict.fromkeys(",;:'\"()-–—‘’“”„«»、，；：", PAUSE),
    **dict.fromkeys("!¡！", SHOUT),
}

_N_FEATURES = 1 << 18
_MIN_WORDS_TO_VOTE = 5
_MIN_CHARACTERS_TO_VOTE = 25
# A token counts as long if it exceeds the plausible length of a key or URL.
_LONGEST_WORD, _USUAL_WORD = 100, 5
_LONG_RUN_BIAS = -2.0
# Smoothing: added to each text's word count so that short texts don't get extreme frequencies.
_PADDING_WORDS = 10
_STEPS, _RATE, _RIDGE = 80, 1.0, 1e-5


class Tokens:
    """Whitespace-delimited tokens of a batch of texts. A shape is a bitmask of character classes."""

    def __init__(self, texts: Sequence[bytes]):
        self._texts = texts
        self.words = words = TokenizedWords(
            [text.decode(errors="replace") for text in texts], _classify_character
        )
        self.lengths = words.ends - words.starts
        is_long = self.lengths > _LONGEST_WORD
        self.shapes = np.bitwise_or.reduceat(
            words.kinds, words.starts
        ) | is_long * np.uint8(LONG)
        self.weights = np.where(is_long, self.lengths / _USUAL_WORD, 1)
        self._sizes = self.total(self.weights) + _PADDING_WORDS
        self.follows = np.diff(words.owners, prepend=-1) == 0
        self.previous = np.roll(words.hashes, 1) * self.follows

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text."""
        return np.bincount(self.words.owners, values, len(self.words.counts))

    def share(self, values: np.ndarray) -> np.ndarray:
        return self.total(values) / np.maximum(self.words.counts, 1)

    def in_long_runs(self) -> np.ndarray:
        """Return the fraction of each text's weight that comes from long tokens."""
        return self.total(self.weights * (self.shapes >= LONG)) / self._sizes

    def alphabet(self) -> np.ndarray:
        """Return the approximate number of distinct characters in each text, up to 64."""
        seen = np.zeros((len(self.words.counts), 64), bool)
        for row, text in zip(seen, self._texts, strict=True):
            row[np.frombuffer(text, np.uint8) & 63] = True
        return seen.sum(axis=1)

    def character_share(self, class_mask: int) -> np.ndarray:
        match_counts = np.add.reduceat(
            self.words.kinds & class_mask != 0, self.words.starts, dtype=np.int32
        )
        return self.share(match_counts) / np.maximum(self.share(self.lengths), 1)

    def variety(self, hashes: np.ndarray) -> np.ndarray:
        """Return each text's log type-token ratio: log(distinct hashes) / log(token count)."""
        keys = np.sort(
            self.words.owners << 40 | (hashes >> np.uint64(24)).astype(np.int64)
        )
        n_distinct = np.bincount(
            keys[find_run_starts(keys)] >> 40, minlength=len(self.words.counts)
        )
        return np.log(np.maximum(n_distinct, 1)) / np.log(
            np.maximum(self.words.counts, 2)
        )

    def bags(self) -> SparseFeatureMatrix:
        """Return hashed frequency features for tokens, (shape, length) pairs and shape bigrams."""
        shapes = self.shapes.astype(np.uint64)
        hashes = self.words.hashes
        shape_lengths = shapes | np.minimum(self.lengths, 20).astype(np.uint64) << 8
        is_repeat = (hashes == self.previous).astype(np.uint64)
        shape_bigrams = (
            shapes | (np.roll(shapes, 1) * self.follows) << 8 | (is_repeat + 1) << 16
        )
        features = (
            mix_hash_bits(np.concatenate([hashes, shape_lengths, shape_bigrams]))
            % _N_FEATURES
        ).astype(np.int64)
        frequencies = self.weights / self._sizes[self.words.owners]
        return SparseFeatureMatrix(
            np.tile(self.words.owners, 3),
            features,
            np.tile(frequencies, 3),
            len(self._sizes),
        )


@dataclass(frozen=True)
class LabellingFunction:
    """A heuristic that votes +1 at or beyond ``good``, -1 at or beyond ``bad``, and 0 in between.

    It abstains on texts with too few tokens to judge. A character-level measure
    (``by_characters``) can still vote -1 on such a text if it has enough characters.
    """

    name: str
    measure: Callable[[Tokens], np.ndarray]
    good: float
    bad: float
    by_characters: bool = False

    def vote(self, tokens: Tokens) -> np.ndarray:
        normalized = (self.measure(tokens) - self.good) / (self.bad - self.good)
        votes = (normalized <= 0).astype(np.int8) - (normalized >= 1)
        has_enough_chars = self.by_characters & (
            tokens.total(tokens.lengths) >= _MIN_CHARACTERS_TO_VOTE
        )
        return votes * (
            (tokens.words.counts >= _MIN_WORDS_TO_VOTE) | has_enough_chars & (votes < 0)
        )


_character_labelling_function = partial(LabellingFunction, by_characters=True)
LABELLING_FUNCTIONS = (
    _character_labelling_function("alphabet", Tokens.alphabet, good=16, bad=5),
    _character_labelling_function(
        "letters", lambda t: t.character_share(LOWER | UPPER), good=0.88, bad=0.7
    ),
    _character_labelling_function(
        "symbols", lambda t: t.character_share(SYMBOL | SHOUT), good=0.02, bad=0.06
    ),
    LabellingFunction(
        "symbol_words", lambda t: t.share(t.shapes & SYMBOL > 0), good=0.08, bad=0.2
    ),
    LabellingFunction(
        "plain_words", lambda t: t.share(_is_plain_word(t.shapes)), good=0.85, bad=0.65
    ),
    _character_labelling_function(
        "capitals", lambda t: t.character_share(UPPER), good=0.12, bad=0.3
    ),
    LabellingFunction(
        "shouts", lambda t: t.share(t.shapes & SHOUT > 0), good=0.05, bad=0.25
    ),
    LabellingFunction(
        "word_length", lambda t: abs(t.share(t.lengths) - 6), good=2.5, bad=4
    ),
    LabellingFunction(
        "echoes", lambda t: t.share(t.words.hashes == t.previous), good=0.05, bad=0.25
    ),
    LabellingFunction(
        "vocabulary", lambda t: t.variety(t.words.hashes), good=0.85, bad=0.72
    ),
    LabellingFunction(
        "phrasing",
        lambda t: t.variety(t.words.hashes + 3 * t.previous),
        good=0.93,
        bad=0.85,
    ),
)


@dataclass(frozen=True)
class QualityModel:
    """A linear quality scorer and the label model that produced its training labels."""

    labels: LabelModel
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[bytes]) -> Iterator[tuple[float]]:
        for chunk in chunk_slices(texts):
            tokens = Tokens(texts[chunk])
            scores = _predict_scores(
                tokens.bags(), tokens.in_long_runs(), self.weights, self.bias
            )
            yield from zip((scores * (tokens.words.counts > 0)).tolist(), strict=True)


def fit_quality_model(
    docs_df: DataFrame,
    labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    *,
    max_examples: int = 8000,
) -> QualityModel:
    """Fit the label model to all documents, and the scorer to at most ``max_examples`` of them."""
    corpus.require({"1 to 12 labellers": 1 <= len(labellers) <= 12})

    def apply_labellers(tokens: Tokens) -> list[list[int]]:
        return np.stack(
            [labeller.vote(tokens) for labeller in labellers], axis=1
        ).tolist()

    def compute_votes(texts: list[bytes]) -> Iterator[tuple]:
        for chunk in chunk_slices(texts):
            yield from zip(apply_labellers(Tokens(texts[chunk])), strict=True)

    texts_df = corpus.select_with_key(docs_df, text=corpus.text_bytes())
    votes_df = corpus.with_computed_columns(
        texts_df.select("text"), compute_votes, [F.col("text")], "votes array<int>"
    )
    # Safe to collect: the number of labellers bounds the number of distinct vote vectors.
    vote_counts = votes_df.groupBy("votes").count().toArrow().to_pydict()
    votes = np.array(vote_counts["votes"], np.int8).reshape(-1, len(labellers))
    order = np.lexsort(votes.T)
    label_model = fit_label_model(votes[order], np.array(vote_counts["count"])[order])

    def build_examples(texts: list[bytes]) -> Iterator[tuple]:
        for tokens in (Tokens(texts[chunk]) for chunk in chunk_slices(texts)):
            posteriors = label_model.posterior(
                np.array(apply_labellers(tokens))
            ).tolist()
            long_token_ratios = tokens.in_long_runs().tolist()
            feature_rows = tokens.bags().summed().by_row()
            for posterior, ratio, features in zip(
                posteriors, long_token_ratios, feature_rows, strict=True
            ):
                yield posterior, ratio, *features

    sample_df = corpus.sample_by_hash(
        texts_df, max_examples / max(sum(vote_counts["count"]), 1), corpus.KEY
    )
    ddl = f"good double, in_runs double, {BAG_DDL}"
    labelled_df = corpus.with_computed_columns(
        sample_df, build_examples, [F.col("text")], ddl
    )
    table = labelled_df.drop("text").orderBy("draw").limit(max_examples).toArrow()
    posteriors = table["good"].to_numpy()
    long_token_ratios = table["in_runs"].to_numpy()
    return QualityModel(
        label_model,
        *_fit_scorer(
            SparseFeatureMatrix.from_table(table), long_token_ratios, posteriors
        ),
    )


def score_quality(
    docs_df: DataFrame, model: QualityModel, *, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` (probability of good quality) and ``keep``. Texts with no words score zero."""
    scored_df = corpus.with_computed_columns(
        docs_df, model.scores, [corpus.text_bytes()], "score double"
    )
    return scored_df.withColumn("keep", F.col("score") >= threshold)


def _predict_scores(
    features: SparseFeatureMatrix,
    long_token_ratios: np.ndarray,
    weights: np.ndarray,
    bias: float,
) -> np.ndarray:
    return sigmoid(
        features.times(weights)
        + bias * (1 - long_token_ratios)
        + _LONG_RUN_BIAS * long_token_ratios
    )


def _fit_scorer(
    features: SparseFeatureMatrix, long_token_ratios: np.ndarray, posteriors: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression using the posteriors as soft labels."""

    def compute_gradients(weights: np.ndarray, bias: np.ndarray) -> list[np.ndarray]:
        errors = (
            _predict_scores(features, long_token_ratios, weights, bias) - posteriors
        ) / max(features.n_rows, 1)
        return [
            features.transposed_times(errors, _N_FEATURES) + _RIDGE * weights,
            errors @ (1 - long_token_ratios),
        ]

    weights, bias = minimize(
        compute_gradients, [np.zeros(_N_FEATURES), np.zeros(())], _STEPS, _RATE
    )
    return weights.astype(np.float32), float(bias)


def _classify_character(character: str) -> int:
    if character.isspace():
        return 0
    if character.isdigit():
        return DIGIT
    # Combining marks, which many scripts use for vowels, fail isalpha() but are valid in identifiers.
    if character != "_" and f"a{character}".isidentifier():
        return UPPER if character.isupper() else LOWER
    return _PUNCTUATION_CLASSES.get(character, SYMBOL)


def _is_plain_word(shapes: np.ndarray) -> np.ndarray:
    return shapes & (LOWER | DIGIT | SYMBOL) == LOWER
