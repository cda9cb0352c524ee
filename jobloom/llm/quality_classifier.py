"""A quality classifier based on supervised subword embeddings (fastText; Joulin et al., 2017).

Word unigrams, word bigrams and character n-grams are hashed into an embedding table. A document is
represented by its mean embedding, which a softmax layer maps to class probabilities (bad, good).
The model is trained with stochastic gradient descent on a bounded sample and scores texts without truncation.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from jobloom.llm.arrays import Ragged, Words, mix, sizes_to_offsets
from jobloom.llm.columns import (
    as_unicode,
    make_arrow_udf,
    or_empty,
    materialize_compressed,
)

log = logging.getLogger(__name__)

# Minimum score for a document to be classified as good.
GOOD_SCORE = 0.7

BUCKET_BITS = 18
CHARACTER_GRAMS = (2, 3, 4)
# Number of zero vectors added to each mean embedding, which shrinks the scores of short texts towards the prior.
SMOOTHING_FEATURES = 200
# The gradient is spread over thousands of features per text, so the embeddings need a higher learning rate.
EMBEDDING_RATE_FACTOR = 100

# The 32-bit golden ratio, for multiplicative hashing.
_MULTIPLIER = np.uint32(0x9E3779B1)


def _extract_hashed_features(texts: pa.Array) -> Iterator[Ragged]:
    """Yield the hash buckets for a batch of texts, one feature type at a time."""
    text_bytes = Ragged.of_texts(texts)
    word_hashes = Words.of(text_bytes).hashes()
    # Hash each bigram by the difference of its word hashes, so all repeated-word bigrams share one embedding.
    for hashes in (
        word_hashes.values,
        mix(word_hashes.following() - word_hashes.values),
    ):
        yield Ragged(
            (hashes >> (64 - BUCKET_BITS)).astype(np.uint32), word_hashes.offsets
        )
    code_points = np.frombuffer(
        text_bytes.values.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    ngrams = Ragged(
        code_points * _MULTIPLIER, sizes_to_offsets(pc.utf8_length(texts).to_numpy())
    )
    for size in range(2, max(CHARACTER_GRAMS) + 1):
        ngrams = Ragged(
            (code_points + ngrams.following()) * _MULTIPLIER, ngrams.offsets
        )
        if size in CHARACTER_GRAMS:
            yield Ragged(ngrams.values >> (32 - BUCKET_BITS), ngrams.offsets)


def _bag_of_features(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct buckets of a single text and their weights in its mean embedding."""
    buckets, counts = np.unique(
        np.concatenate([group.values for group in _extract_hashed_features(text)]),
        return_counts=True,
    )
    return buckets, (counts / (counts.sum() + SMOOTHING_FEATURES)).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier: bucket embeddings, softmax parameters and the number of training ``examples``."""

    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    examples: int

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as one row to a new Parquet directory, so later corpora can be scored consistently."""
        arrays = {
            "embeddings": self.embeddings,
            "weights": self.weights,
            "bias": self.bias,
        }
        columns = {name: [values.ravel()] for name, values in arrays.items()} | {
            "examples": [self.examples]
        }
        spark.createDataFrame(pa.table(columns)).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by ``save``."""
        table = spark.read.parquet(path).toArrow()
        embeddings, weights, bias = (
            table[name][0].values.to_numpy()
            for name in ("embeddings", "weights", "bias")
        )
        return cls(
            embeddings.reshape(1 << BUCKET_BITS, -1),
            weights.reshape(-1, 2),
            bias,
            table["examples"][0].as_py(),
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is good. Null or empty text scores the class prior."""
        # The output layer is linear, so it can be applied to the embeddings before averaging.
        bucket_log_odds = self.embeddings @ (self.weights[:, 1] - self.weights[:, 0])
        broadcast_log_odds = SparkSession.active().sparkContext.broadcast(
            bucket_log_odds
        )
        bias = self.bias

        def score_batch(texts: pa.Array) -> pa.Array:
            totals = np.zeros(len(texts))
            counts = np.full(len(texts), SMOOTHING_FEATURES)
            for group in _extract_hashed_features(texts):
                totals += Ragged(
                    broadcast_log_odds.value.take(group.values), group.offsets
                ).sums()
                counts += group.sizes
            return pa.array(_softmax(np.outer(totals / counts, [0, 1]) + bias)[:, 1])

        return make_arrow_udf(score_batch, "double")(as_unicode(text))


def _fit_gradient_descent(
    texts: pa.Array,
    labels: np.ndarray,
    embedding_dim: int,
    steps: int,
    learning_rate: float,
) -> QualityModel:
    rng = np.random.default_rng(0)
    embeddings = np.zeros((1 << BUCKET_BITS, embedding_dim), np.float32)
    weights = rng.normal(0, embedding_dim**-0.5, (embedding_dim, 2)).astype(np.float32)
    # The bias is fixed by the label frequencies, so a text with no informative features scores the class prior.
    bias = np.log1p(np.bincount(labels, minlength=2), dtype=np.float32)
    feature_bags = [_bag_of_features(texts.slice(row, 1)) for row in range(len(texts))]
    for step, example_index in enumerate(
        rng.integers(len(feature_bags), size=steps) if feature_bags else ()
    ):
        buckets, feature_weights = feature_bags[example_index]
        vectors = embeddings.take(buckets, axis=0)
        mean_embedding = feature_weights @ vectors
        error = _softmax(mean_embedding @ weights + bias)
        error[labels[example_index]] -= 1
        error *= learning_rate * (1 - step / steps)
        embeddings[buckets] = vectors - np.outer(
            feature_weights, EMBEDDING_RATE_FACTOR * (weights @ error)
        )
        weights -= np.outer(mean_embedding, error)
    return QualityModel(embeddings, weights, bias, len(feature_bags))


def _sample_training_data(
    documents: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> pa.Table:
    """Sample the labelled texts with the lowest id hashes, dropping the longest to stay within ``max_bytes``."""
    labelled = labels.distinct().join(
        documents.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = labelled.orderBy(xxhash64("doc_id"), "label").limit(max_examples)
    examples = documents.select("doc_id", or_empty("text").alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    key_cols = ["doc_id", "label"]
    examples = materialize_compressed(
        examples.groupBy(key_cols).agg(F.max("text").alias("text"))
    )
    sizes = examples.select(*key_cols, octet_length("text").alias("size"))
    cumulative_sizes = sizes.withColumn(
        "bytes", F.sum("size").over(Window.orderBy("size", *key_cols))
    )
    within_budget = broadcast(cumulative_sizes.filter(col("bytes") <= max_bytes))
    sample = examples.join(within_budget, key_cols, "left_semi").select(
        as_unicode("text").alias("text"), "label"
    )
    return sample.toArrow().sort_by([("text", "ascending"), ("label", "ascending")])


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 4_000,
    max_bytes: int = 24 << 20,
    embedding_dim: int = 8,
    steps: int = 16_000,
    learning_rate: float = 0.05,
) -> QualityModel:
    """Train a model on the documents whose ``label_col`` in ``labels`` is 1 (good) or 0 (bad), using only their text.

    The training sample is deterministic and limited to ``max_examples`` untruncated texts and ``max_bytes`` bytes.
    Training runs for ``steps`` single-example updates while ``learning_rate`` decays linearly to zero.

    Null ids and other labels are ignored, and rows are deduplicated. An id with both labels is used for both classes;
    an id with several texts uses the last in code-point order. With no training examples, every text scores 0.5.
    """
    valid_labels = labels.filter(col(label_col).isin(0, 1)).select(
        "doc_id", col(label_col).cast("int").alias("label")
    )
    sample = _sample_training_data(documents, valid_labels, max_examples, max_bytes)
    log.info("fitting the quality model on %d examples", len(sample))
    return _fit_gradient_descent(
        sample["text"].combine_chunks(),
        sample["label"].to_numpy(),
        embedding_dim,
        steps,
        learning_rate,
    )


def score_documents(
    documents: DataFrame, model: QualityModel, output: str = "score"
) -> DataFrame:
    """Add the quality score of ``text`` as column ``output``, replacing any existing column of that name.

    All rows are preserved regardless of id, along with their other columns.
    """
    return documents.withColumn(output, model.score("text"))


def drop_low_quality_documents(
    documents: DataFrame, model: QualityModel, threshold: float = GOOD_SCORE
) -> DataFrame:
    """Keep documents scoring at least ``threshold``, with the schema unchanged. An untrained model keeps all rows."""
    return (
        documents.filter(model.score("text") >= threshold)
        if model.examples
        else documents
    )
