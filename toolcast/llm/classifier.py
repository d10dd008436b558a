"""Document quality classifier using k-nearest neighbours (kNN) in a latent semantic space.

Each text is a bag of terms: hashed words, hashed character-shape trigrams, and the distance from each
word to its previous occurrence. The latent space is a truncated SVD of the centred TF-IDF matrix of
the training examples. The example vectors are broadcast, and documents are compared with all of them,
one block at a time.
"""

from __future__ import annotations

import string
import zlib
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolcast.llm.batches import (
    binary_array_to_matrix,
    flatten_bytes,
    map_texts,
    matrix_to_binary_array,
    split_words,
    l2_normalise_rows,
)
from toolcast.llm.corpus import stored

WORD_BUCKETS = 768
SHAPE_BUCKETS = 240
DISTANCE_BUCKETS = 16
NUM_FEATURES = WORD_BUCKETS + SHAPE_BUCKETS + DISTANCE_BUCKETS
MAX_EXAMPLES = 10_000

_BLOCK_PRODUCTS = 1 << 20
# Treat similarities this close as ties, because a dot product's rounding depends on its position in a block.
_TIE_TOLERANCE = 1e-9
# Map each byte to its shape: uppercase to "A", digits to "0", and lowercase and non-ASCII to "a".
_WORD_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)


@dataclass(frozen=True)
class LatentKnnModel:
    """A kNN model: IDF weights (`rarity`), mean (`centre`), components (`axes`) and labelled unit `vectors`."""

    rarity: np.ndarray
    centre: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def place(self, weights: np.ndarray) -> np.ndarray:
        """Project `compute_term_weights` rows to latent unit vectors. A text without terms maps to zero."""
        centred = l2_normalise_rows(weights * self.rarity) - self.centre
        return l2_normalise_rows(centred @ self.axes) * weights.any(
            axis=1, keepdims=True
        )


def fit_knn_model(
    docs: DataFrame,
    labels: DataFrame,
    dimensions: int = 48,
    max_examples: int = MAX_EXAMPLES,
) -> LatentKnnModel:
    """Fit the model on the documents listed in `labels` (`doc_id`, `label` 0 or 1).

    At most `max_examples` documents are sampled by a hash of the id. This bounds both the data collected
    to the driver (2 KB per example) and the broadcast during scoring. Null labels, null ids and labels with
    no matching document are dropped. Duplicate ids become one example with the mean label and minimum text.
    """
    mean_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    matched_labels = mean_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = stored(
        matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples),
        "examples",
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    examples = texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    terms = map_texts(
        F.col("text"),
        lambda batch: matrix_to_binary_array(compute_term_weights(batch)),
        "binary",
    )
    table = (
        examples.select("doc_id", "label", terms.alias("terms"))
        .toArrow()
        .sort_by("doc_id")
    )
    if not table.num_rows:
        return LatentKnnModel(
            np.ones(NUM_FEATURES),
            np.zeros(NUM_FEATURES),
            np.zeros((NUM_FEATURES, 0)),
            np.zeros((1, 0)),
            np.zeros(1),
        )

    weights = binary_array_to_matrix(table["terms"].combine_chunks(), np.float16)
    blocks = np.array_split(weights, 1 + weights.size // _BLOCK_PRODUCTS)
    idf = 1 + np.log((1 + len(weights)) / (1 + np.count_nonzero(weights, axis=0)))
    # Count one extra empty example so that the mean differs from the examples even if they are all identical.
    mean = sum(l2_normalise_rows(block * idf).sum(axis=0) for block in blocks) / (
        len(weights) + 1
    )
    scatter_matrix = sum(
        rows.T @ rows
        for rows in (l2_normalise_rows(block * idf) - mean for block in blocks)
    )
    eigvals, eigvecs = np.linalg.eigh(scatter_matrix)
    model = LatentKnnModel(
        idf,
        mean,
        eigvecs[:, eigvals > _TIE_TOLERANCE][:, -dimensions:],
        np.zeros(0),
        np.zeros(0),
    )
    return replace(
        model,
        vectors=np.concatenate(list(map(model.place, blocks))),
        labels=table["label"].to_numpy(),
    )


def score_documents(
    docs: DataFrame, model: LatentKnnModel, neighbours: int = 10
) -> DataFrame:
    """Return `doc_id` and a `score` from 0 to 1 for each row of `docs`; higher means label 1 is more likely.

    The score is the mean label of the `neighbours` nearest examples, weighted by cosine similarity.
    Examples tied with the last neighbour are included, and those without positive similarity are excluded.
    The score is 0 if the text is null, empty or similar to no example, or if the model has no examples.
    It depends only on the full text, so duplicate rows get the same score, null ids pass through and other
    columns are ignored. Empty input produces no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))
    score = map_texts(
        F.col("text"),
        partial(_predict_scores, shared=broadcast_model, neighbours=neighbours),
        "double",
    )
    return docs.select("doc_id", score.alias("score"))


def compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return square-root term frequencies per text, normalised separately for words, shapes and distances."""
    words, text_indices = split_words(texts)

    def count_terms(terms: np.ndarray, buckets: int) -> np.ndarray:
        return np.bincount(
            text_indices * buckets + terms, minlength=len(texts) * buckets
        ).reshape(len(texts), -1)

    encoded = words.cast(pa.binary()).dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    hashes = np.fromiter(
        map(zlib.crc32, encoded.dictionary.to_numpy(zero_copy_only=False)), np.int64
    )
    word_counts = count_terms((hashes % WORD_BUCKETS)[word_ids], WORD_BUCKETS)

    # First occurrences go in bucket 0; repeats are bucketed by the bit length of the distance to the previous one.
    order = (
        np.sort(word_ids.astype(np.int64) << 32 | np.arange(len(word_ids))) & 0xFFFFFFFF
    )
    is_repeat = (np.diff(word_ids[order]) == 0) & (np.diff(text_indices[order]) == 0)
    distances = np.zeros(len(word_ids), np.int64)
    distances[order[1:][is_repeat]] = np.minimum(
        np.frexp(np.diff(order)[is_repeat])[1], DISTANCE_BUCKETS - 1
    )

    data, offsets = flatten_bytes(texts)
    shapes = np.frombuffer(
        data.tobytes().translate(_WORD_SHAPE_TABLE), np.uint8
    ).astype(np.uint32)
    trigrams = shapes[:-2] << 16 | shapes[1:-1] << 8 | shapes[2:]
    # Fibonacci hashing: multiply by 2 ** 32 divided by the golden ratio and keep the high bits.
    hashed = trigrams * np.uint32(2_654_435_769) // (2**32 // SHAPE_BUCKETS)
    spans = zip(offsets[:-1], np.maximum(offsets[:-1], offsets[1:] - 2), strict=True)
    shape_counts = np.array(
        [
            np.bincount(hashed[start:end], minlength=SHAPE_BUCKETS)
            for start, end in spans
        ]
    )
    feature_groups = word_counts, shape_counts, count_terms(distances, DISTANCE_BUCKETS)
    return np.hstack(
        [l2_normalise_rows(np.sqrt(group)) for group in feature_groups]
    ).astype(np.float16)


def _predict_scores(texts: pa.Array, shared: Broadcast, neighbours: int) -> pa.Array:
    model = LatentKnnModel(**shared.value)
    embeddings = model.place(compute_term_weights(texts))
    labels = model.labels
    kth = max(len(labels) - neighbours, 0)
    scores = []
    for block in np.array_split(
        embeddings, 1 + len(embeddings) * len(labels) // _BLOCK_PRODUCTS
    ):
        cosines = block @ model.vectors.T
        thresholds = np.maximum(
            np.partition(cosines, kth, axis=1)[:, [kth]] - _TIE_TOLERANCE,
            _TIE_TOLERANCE,
        )
        rows, neighbour_indices = np.nonzero(cosines >= thresholds)
        weights = cosines[rows, neighbour_indices]
        totals = np.bincount(rows, weights, len(block))
        scores.append(
            np.bincount(rows, weights * labels[neighbour_indices], len(block))
            / np.where(totals > 0, totals, 1)
        )
    return pa.array(np.concatenate(scores))
