"""Toxicity scoring with a classifier chain (Read, Pfahringer, Holmes and Frank, 2011).

Each category has a linear model whose features are the words of the full text and the probabilities of all preceding
categories. Training uses out-of-fold probabilities, so that later classifiers do not give them more weight than
their accuracy on unseen text justifies.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.batches import map_texts, lengths_to_offsets
from orderloom.llm.logistic import SparseBinaryMatrix, fit_logistic, sigmoid
from orderloom.llm.words import hash_words, sorted_distinct

MAX_TRAINING_ROWS = 20_000


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted classifier chain.

    Classifier `i` uses `word_weights[i]` for words and `link_weights[i]` for the intercept and preceding predictions.
    """

    categories: tuple[str, ...]
    vocabulary: np.ndarray
    word_weights: np.ndarray
    link_weights: tuple[np.ndarray, ...]


def _distinct_words(texts: pa.Array) -> pa.Array:
    word_hashes, word_counts = hash_words(texts, split_marks=True)
    hashes_per_text = np.split(
        word_hashes.view(np.int64), lengths_to_offsets(word_counts)[1:-1]
    )
    return pa.array(
        [sorted_distinct(hashes) for hashes in hashes_per_text], pa.list_(pa.int64())
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str], rows: int, seed: int
) -> pa.Table:
    """Sample up to `rows` distinct labelled texts, with columns `lot` (a seeded text hash), `words` and `label_<i>`."""
    label_cols = [f"label_{i}" for i in range(len(categories))]
    label_aggs = [F.max(name).alias(name) for name in label_cols]
    flags = [
        (F.col(category).cast("double") > 0).cast("double") for category in categories
    ]
    valid_labels = (
        labels.select("doc_id", *flags)
        .toDF("doc_id", *label_cols)
        .dropna(subset="doc_id")
        .dropna("all", subset=label_cols)
    )
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(*label_aggs)
        .orderBy(F.xxhash64("doc_id", F.lit(seed)))
        .limit(rows)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    # Keep one text per id so that the row limit holds even with duplicate ids.
    texts = labelled_docs.groupBy("doc_id", *label_cols).agg(
        F.max("text").alias("text")
    )
    # Deduplicate texts to prevent leakage between folds.
    distinct_texts = texts.groupBy("text").agg(*label_aggs)
    words = map_texts(_distinct_words, "text", "array<bigint>").alias("words")
    return distinct_texts.select(
        F.xxhash64("text", F.lit(seed)).alias("lot"), words, *label_cols
    ).toArrow()


def predict_out_of_fold(
    word_features: SparseBinaryMatrix,
    dense_features: np.ndarray,
    labels: np.ndarray,
    fold_ids: np.ndarray,
) -> np.ndarray:
    """Predict each document's probability with a model fitted on the other folds."""
    predictions = np.zeros(len(labels))
    for fold in np.unique(fold_ids):
        held_out = fold_ids == fold
        predictions[held_out] = fit_logistic(
            word_features, dense_features, np.where(held_out, np.nan, labels)
        ).probabilities[held_out]
    return predictions


def _fit_sample(
    sample: pa.Table, categories: Sequence[str], folds: int
) -> ClassifierChain:
    encoded_words = pc.list_flatten(sample["words"]).dictionary_encode()
    word_counts = pc.list_value_length(sample["words"]).to_numpy()
    sample = sample.drop_columns("words").combine_chunks()
    encoded_words = encoded_words.combine_chunks()
    # Arrow's pool would otherwise retain the memory freed from the hashes, leaving it unavailable for training.
    pa.default_memory_pool().release_unused()
    rows = np.repeat(np.arange(len(sample), dtype=np.int32), word_counts)
    word_features = SparseBinaryMatrix(
        rows,
        encoded_words.indices.to_numpy(),
        len(sample),
        len(encoded_words.dictionary),
    )
    fold_ids = sample["lot"].to_numpy() % folds

    dense_features = np.ones((len(sample), 1))
    models = []
    for i in range(len(categories)):
        targets = sample[f"label_{i}"].to_numpy()
        models.append(fit_logistic(word_features, dense_features, targets))
        if i + 1 < len(categories):
            dense_features = np.column_stack(
                [
                    dense_features,
                    predict_out_of_fold(
                        word_features, dense_features, targets, fold_ids
                    ),
                ]
            )

    word_weights = np.array([model.word_weights for model in models])
    nonzero_mask = word_weights.any(axis=0)
    link_weights = tuple(model.dense_weights for model in models)
    return ClassifierChain(
        tuple(categories),
        encoded_words.dictionary.to_numpy()[nonzero_mask],
        word_weights[:, nonzero_mask],
        link_weights,
    )


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int = MAX_TRAINING_ROWS,
    folds: int = 3,
    seed: int = 0,
) -> ClassifierChain:
    """Fit one classifier for each binary column of `labels` named in `categories`, in that order.

    `docs` must have `doc_id` and `text`. To bound memory use, training is limited to the `max_rows` labelled ids with
    the lowest seeded hashes. For duplicate ids, the text that sorts last is used. A null label excludes the document
    from that classifier, and a null id excludes it from all of them. Conflicting labels for the same id or text
    resolve to positive. A classifier with no positive examples rejects nothing.
    """
    if folds < 2 or not categories:
        raise ValueError("a chain needs a category and at least two folds")
    chain = _fit_sample(
        _sample_training_data(docs, labels, categories, max_rows, seed),
        categories,
        folds,
    )
    # Release the sample's memory for later jobs. Include the system pool because NumPy uses the system allocator.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    return chain


def probabilities(chain: ClassifierChain, text: Column | str = "text") -> Column:
    """Return a struct column of per-category probabilities. Null and empty texts are scored as having no words."""

    def predict(texts: pa.Array) -> pa.Array:
        word_hashes, word_counts = hash_words(texts, split_marks=True)
        vocab_indices = (
            pc.index_in(
                pa.array(word_hashes.view(np.int64)), pa.array(chain.vocabulary)
            )
            .fill_null(-1)
            .to_numpy()
        )
        packed_indices = (
            np.repeat(np.arange(len(texts)), word_counts) << 32
        ) + vocab_indices
        rows, cols = np.divmod(
            sorted_distinct(packed_indices[vocab_indices >= 0]), 2**32
        )
        dense_features = [np.ones(len(texts))]
        for word_weights, link_weights in zip(chain.word_weights, chain.link_weights):
            dense_features.append(
                sigmoid(
                    np.bincount(rows, word_weights[cols], len(texts))
                    + link_weights @ dense_features
                )
            )
        return pa.StructArray.from_arrays(dense_features[1:], chain.categories)

    return map_texts(
        predict,
        text,
        f"struct<{', '.join(f'`{name}`: double' for name in chain.categories)}>",
    )


def _any_above(scores: Column, categories: Sequence[str], threshold: float) -> Column:
    return F.array_max(F.array(*[scores[name] for name in categories])) > threshold


def score_toxicity(
    docs: DataFrame,
    chain: ClassifierChain,
    reject_on: Sequence[str],
    threshold: float = 0.5,
) -> DataFrame:
    """Return `doc_id`, `is_toxic` and one `p_<category>` per category for every row of `docs`, including duplicates.

    `is_toxic` is true if any category in `reject_on` has a probability above `threshold`. Requires no shuffle.
    """
    scores = F.col("scores")
    return docs.select("doc_id", probabilities(chain).alias("scores")).select(
        "doc_id",
        _any_above(scores, reject_on, threshold).alias("is_toxic"),
        *[scores[name].alias(f"p_{name}") for name in chain.categories],
    )


def drop_toxic(
    docs: DataFrame,
    chain: ClassifierChain,
    reject_on: Sequence[str],
    threshold: float = 0.5,
) -> DataFrame:
    """Filter out the rows of `docs` that `score_toxicity` flags as toxic, preserving all columns."""
    scored_docs = docs.select(
        F.struct("*").alias("row"), probabilities(chain).alias("scores")
    )
    return scored_docs.filter(
        ~_any_above(F.col("scores"), reject_on, threshold)
    ).select("row.*")
