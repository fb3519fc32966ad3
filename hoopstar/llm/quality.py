"""Rank documents by quality with a Bradley-Terry model, and keep those above a score quantile.

A document's *strength* is a weighted sum of its features, and one document is preferred to
another with probability ``sigmoid(strength difference)``.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, floor, least, lit, when

from hoopstar.llm import arrays
from hoopstar.llm.frames import bounded_sample, allow_skew_join, with_text_results
from hoopstar.llm.words import CASELESS_WORDS, WHITE_SPACE, Words
from hoopstar.operators.joins import prefilter_by_batch_keys
from hoopstar.runtime.scratch import staged

# The fraction of a text's bytes in each of these character classes is a feature.
CHARACTER_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "stops": b".,",
    "exclamations": b"!?",
    "punctuation": b"\"'()-/:;=@_",
    "symbols": b"#$%&*+<>[\\]^`{|}~",
    "line_breaks": b"\n",
    "blanks": WHITE_SPACE.replace(b"\n", b""),
}
WORD_RATIO_FEATURES = (
    "short_words",
    "stuttered_words",
    "repeated_words",
    "repeated_triples",
)
FEATURES = (*CHARACTER_CLASSES, *WORD_RATIO_FEATURES, "log_words", "log_word_length")
QUALITY_THRESHOLD = 0.7

# Smoothing terms added to the ratio denominators, so that short texts count as weak evidence.
_PRIOR_WORDS, _PRIOR_BYTES = 5, 30
_STRENGTH_STEP = 1 / 256


def with_features(docs: DataFrame) -> DataFrame:
    """Add a ``features`` array of :data:`FEATURES` for each full text; null if it has no words."""
    return with_text_results(docs, _extract_features, "features array<double>")


def _extract_features(texts: pa.Array) -> list[pa.Array]:
    words = Words(texts, CASELESS_WORDS)
    text_sizes = np.diff(words.text_starts)
    bins = np.repeat(np.arange(len(texts)) * 256, text_sizes) + np.frombuffer(
        words.data, np.uint8
    )
    histogram = np.bincount(bins, minlength=256 * len(texts)).reshape(-1, 256)
    char_counts = [
        histogram[:, list(chars)].sum(axis=1) for chars in CHARACTER_CLASSES.values()
    ]
    word_lengths = words.ends - words.starts
    trigram_starts = words.run_starts(3)
    match_text_indices = [
        words.text_of[word_lengths <= 3],
        words.text_of[~arrays.changes(words.hashes, words.text_of)],
        _get_repeat_text_indices(words.text_of, words.hashes),
        _get_repeat_text_indices(
            words.text_of[trigram_starts], words.run_hashes(trigram_starts, 3)
        ),
    ]
    match_counts = [
        np.bincount(indices, minlength=len(texts)) for indices in match_text_indices
    ]
    mean_word_length = np.bincount(
        words.text_of, word_lengths, len(texts)
    ) / np.maximum(words.counts, 1)
    matrix = np.column_stack(
        [
            *(count / (text_sizes + _PRIOR_BYTES) for count in char_counts),
            *(count / (words.counts + _PRIOR_WORDS) for count in match_counts),
            np.log1p(words.counts),
            np.log1p(mean_word_length),
        ]
    )
    offsets = np.arange(0, matrix.size + 1, len(FEATURES), dtype=np.int32)
    return [
        pa.ListArray.from_arrays(
            offsets, matrix.ravel(), mask=pa.array(words.counts == 0)
        )
    ]


def _get_repeat_text_indices(
    text_indices: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Return the text index of each hash that duplicates an earlier one in the same text."""
    keys = np.sort(text_indices << 40 | (hashes >> 24).view(np.int64))
    return keys[~arrays.changes(keys)] >> 40


@dataclass(frozen=True)
class QualityRanker:
    """A linear model over :data:`FEATURES`, where ``cut`` is the minimum accepted strength."""

    weights: tuple[float, ...] = (0.0,) * len(FEATURES)
    cut: float = 0.0

    @property
    def strength(self) -> Column:
        """The weighted sum of a row's ``features``."""
        return sum(col("features")[i] * weight for i, weight in enumerate(self.weights))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``features``, a ``quality_score`` from 0 to 1, and an ``accepted`` flag.

        The score is the probability of being preferred to a fixed baseline, calibrated so that a
        document at the cutoff scores :data:`QUALITY_THRESHOLD` and is accepted. It depends only
        on the document's full text. Null texts and texts with no words score 0.
        """
        shortfall = least(self.cut - self.strength, lit(700.0))
        probability = QUALITY_THRESHOLD / (
            QUALITY_THRESHOLD + (1 - QUALITY_THRESHOLD) * exp(shortfall)
        )
        score = when(col("features").isNull(), 0.0).otherwise(probability)
        scored = with_features(docs).withColumn("quality_score", score)
        return scored.withColumn("accepted", col("quality_score") >= QUALITY_THRESHOLD)

    def rejecting(self, fraction: float, features_df: DataFrame) -> "QualityRanker":
        """Return a ranker whose cutoff is the ``fraction`` quantile of the non-null strengths.

        The cutoff is the midpoint of the strengths on either side of the quantile. Strengths are
        bounded, so they are bucketed and only the histogram is collected to the driver.
        """
        bucket = floor(self.strength / _STRENGTH_STEP).alias("step")
        histogram = (
            features_df.select(bucket)
            .dropna()
            .groupBy("step")
            .count()
            .toArrow()
            .sort_by("step")
        )
        if not len(histogram):
            return self
        buckets = histogram["step"].to_numpy()
        cum_counts = np.cumsum(histogram["count"].to_numpy())
        n_rejected = min(round(fraction * cum_counts[-1]), cum_counts[-1] - 1)
        lower, upper = buckets[
            np.searchsorted(cum_counts, [n_rejected, n_rejected + 1])
        ].tolist()
        return replace(self, cut=(min(lower + 1, upper) + upper) / 2 * _STRENGTH_STEP)


def train_ranker(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 20_000,
    pairs_per_doc: int = 8,
) -> QualityRanker:
    """Train a ranker to prefer documents with ``quality`` 1 in ``labels`` to those with 0.

    The weights are fitted on at most ``sample_size`` documents per class, each used in at least
    ``pairs_per_doc`` pairs. The cutoff is the quantile of all labelled documents' strengths that
    rejects as many as are labelled 0. To reject a fixed fraction of a corpus, use
    ``ranker.rejecting(fraction, with_features(docs))``.

    Null ids, null or conflicting labels and texts with no words are ignored. If either class is
    then empty, there is no preference to learn and the ranker accepts every text that has words.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("highest"))
        .filter("quality = highest")
        .drop("highest")
    )
    candidates = prefilter_by_batch_keys(
        valid_labels, docs.select("doc_id", "text"), "doc_id"
    )
    features_df = with_features(candidates).drop("text").dropna()
    with staged(features_df.join(allow_skew_join(valid_labels), "doc_id")) as labelled:
        class_counts = dict(labelled.groupBy("quality").count().collect())
        if len(class_counts) < 2:
            return QualityRanker()

        def sample_features(quality: int) -> np.ndarray:
            class_df = labelled.filter(col("quality") == quality)
            features = bounded_sample(
                class_df, "doc_id", class_counts[quality], sample_size
            )["features"]
            return arrays.from_lists(features)[0].to_numpy().reshape(-1, len(FEATURES))

        positives = sample_features(1)
        negatives = sample_features(0)
        pair_ids = np.arange(pairs_per_doc * max(len(positives), len(negatives)))
        shuffled_ids = np.random.default_rng(0).permutation(pair_ids)
        weights = fit_pairwise_weights(
            positives[pair_ids % len(positives)],
            negatives[shuffled_ids % len(negatives)],
        )
        negative_fraction = class_counts[0] / (class_counts[0] + class_counts[1])
        return QualityRanker(tuple(weights.tolist())).rejecting(
            negative_fraction, labelled
        )


def fit_pairwise_weights(
    preferred: np.ndarray, other: np.ndarray, ridge: float = 1e-4
) -> np.ndarray:
    """Fit weights that minimise the mean logistic loss on pairwise feature differences.

    Uses Newton's method on differences normalised to unit scale. The ``ridge`` penalty keeps the
    weights finite even if the pairs are linearly separable.
    """
    differences = preferred - other
    scale = np.sqrt(np.mean(differences**2, axis=0)) + 1e-2
    differences = differences / scale
    weights = np.zeros(differences.shape[1])

    def loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, -differences @ candidate).mean()
            + ridge / 2 * candidate @ candidate
        )

    best_loss = math.inf
    while (current_loss := loss(weights)) < best_loss - 1e-12:
        best_loss = current_loss
        error_prob = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = ridge * weights - error_prob @ differences / len(differences)
        hessian = (
            (differences.T * (error_prob * (1 - error_prob)))
            @ differences
            / len(differences)
        )
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
        while loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    return weights / scale
