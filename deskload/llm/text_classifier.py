"""Language-agnostic logistic regression classifier trained on text composition and vocabulary features."""

from __future__ import annotations

import string
import sys
import unicodedata
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskload.frames import with_columns
from deskload.functions.literals import literal
from deskload.llm.rows import save
from deskload.llm.vocabulary import NUM_VOCABULARY_FEATURES, Vocabulary, extract_terms
from deskload.llm.words import WORD_PATTERN, WordBatch
from deskload.llm.workers import Columns, to_list_array, map_texts

# Characters are classified by the first prefix that matches their Unicode category, except that the newline and each
# ASCII punctuation character get their own class.
CATEGORIES = ("Lu", "L", "M", "N", "P", "S", "Z", "C")
SPECIAL_CHARACTERS = "\n" + string.punctuation
NUM_CHARACTER_CLASSES = len(CATEGORIES) + len(SPECIAL_CHARACTERS)
NUM_WORD_FEATURES = 5
NUM_FEATURES = NUM_CHARACTER_CLASSES + NUM_WORD_FEATURES + NUM_VOCABULARY_FEATURES

RIDGE_PENALTY = 0.01
NEWTON_STEPS = 50


@dataclass(frozen=True)
class TextClassifier:
    """Linear model for the log odds of good quality. ``base_log_odds`` is the log odds of the training labels."""

    vocabulary: Broadcast[Vocabulary]
    weights: tuple[float, ...]
    intercept: float
    base_log_odds: float

    @classmethod
    def fit(
        cls, texts: DataFrame, labels: DataFrame, max_labels: int
    ) -> TextClassifier:
        """Train on the ``texts`` that have ``labels`` (``doc_id``, ``good``), sampling at most ``max_labels`` of them.

        If either class has no examples, return a constant model that predicts the smoothed fraction of good labels.
        """
        labels = save(
            labels.join(texts.select("doc_id"), "doc_id", "left_semi"), "labels"
        )
        fraction = max_labels / max(labels.count(), 1)
        sampled_labels = with_columns(
            labels, draw="xxhash64(doc_id) / pow(2, 64) + 0.5"
        ).filter(f"draw <= {literal(fraction)}")
        train_df = texts.join(
            F.broadcast(sampled_labels.orderBy("draw").limit(max_labels)), "doc_id"
        )
        train_df = save(
            train_df.select("draw", "good", "text").filter(
                f"text RLIKE {WORD_PATTERN}"
            ),
            "labelled",
        )
        vocabulary = texts.sparkSession.sparkContext.broadcast(
            Vocabulary.count(train_df)
        )

        def featurize_batch(batch: pa.RecordBatch) -> Columns:
            features = extract_text_features(batch["text"], vocabulary.value)
            return [
                batch["draw"],
                batch["good"],
                to_list_array(
                    features.ravel(), NUM_FEATURES * np.arange(len(batch) + 1)
                ),
            ]

        sample = map_texts(
            train_df,
            featurize_batch,
            "draw DOUBLE, good BOOLEAN, features ARRAY<FLOAT>",
        ).toArrow()
        sample = sample.sort_by("draw")
        targets = sample["good"].to_numpy().astype(float)
        base_log_odds = float(
            np.log((targets.sum() + 0.5) / (len(targets) - targets.sum() + 0.5))
        )
        if targets.all() or not targets.any():
            return cls(vocabulary, (0.0,) * NUM_FEATURES, base_log_odds, base_log_odds)
        features = (
            sample["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(targets), -1)
        )
        *weights, intercept = _fit_logistic_regression(
            np.column_stack([features, np.ones(len(targets))]), targets
        ).tolist()
        return cls(vocabulary, tuple(weights), intercept, base_log_odds)

    def score(self, df: DataFrame) -> DataFrame:
        """Replace the ``text`` column with the ``log_odds`` of the full text, or null if it has no words."""

        def score_batch(batch: pa.RecordBatch) -> Columns:
            features = extract_text_features(batch["text"], self.vocabulary.value)
            log_odds = np.vecdot(features, self.weights) + self.intercept
            return [
                *batch.drop_columns("text").columns,
                pa.array(log_odds, mask=~features.any(axis=1)),
            ]

        return map_texts(
            df, score_batch, f"{df.drop('text').schema.toDDL()}, log_odds DOUBLE"
        )


def extract_text_features(texts: pa.Array, vocabulary: Vocabulary) -> np.ndarray:
    """Return a feature matrix with one row per text. Texts without words get a row of zeros."""
    words = WordBatch(texts)
    features = np.zeros((len(texts), NUM_FEATURES), np.float32)
    for row, text, terms, span in zip(
        features, texts.to_pylist(), extract_terms(texts, words), pairwise(words.bounds)
    ):
        if len(word_codes := words.coded[1][slice(*span)]):
            row[:-NUM_VOCABULARY_FEATURES] = _composition_features(text, word_codes)
            row[-NUM_VOCABULARY_FEATURES:] = list(vocabulary.features(terms))
    return features


def _composition_features(text: str, word_codes: np.ndarray) -> np.ndarray:
    """Compute the character, repetition and length features of a text.

    These are the square roots of the fractions of each character class and of distinct, most frequent and consecutively
    repeated words, followed by the log-scaled word count and characters per word.
    """
    classes = _build_character_classes().take(
        np.frombuffer(text.encode("utf-32-le"), "<u4")
    )
    _, word_counts = np.unique(word_codes, return_counts=True)
    repetition = np.array(
        [
            len(word_counts),
            word_counts.max() - 1,
            np.count_nonzero(word_codes[1:] == word_codes[:-1]),
        ]
    )
    fractions = np.concatenate(
        [
            np.bincount(classes, minlength=NUM_CHARACTER_CLASSES) / len(text),
            repetition / len(word_codes),
        ]
    )
    return np.concatenate(
        [
            np.sqrt(fractions),
            np.log([len(word_codes), len(text) / len(word_codes)]) / 10,
        ]
    )


@cache
def _build_character_classes() -> np.ndarray:
    get_class_id = cache(
        lambda category: [category.startswith(prefix) for prefix in CATEGORIES].index(
            True
        )
    )
    classes = np.fromiter(
        map(
            get_class_id, map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
        ),
        np.uint8,
    )
    classes[list(map(ord, SPECIAL_CHARACTERS))] = range(
        len(CATEGORIES), NUM_CHARACTER_CLASSES
    )
    return classes


def _fit_logistic_regression(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit an L2-regularized logistic regression by Newton's method, halving any step that would increase the loss."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * targets) * (features @ weights)).sum()
            + RIDGE_PENALTY / 2 * weights @ weights
        )

    weights = np.zeros(features.shape[1])
    for _ in range(NEWTON_STEPS):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = (
            features.T * (probs * (1 - probs))
        ) @ features + RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (targets - probs) - RIDGE_PENALTY * weights
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights
