"""Training and test loss of softmax regression after each epoch of full-batch gradient descent.

Spark ML reports only the training objective, and its optimiser takes a varying number of passes per step. Here each
epoch is one Spark job, in which every task returns the loss and gradient for its partition.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from quillprint.functions.sparse import to_dense_matrix
from quillprint.operators.splits import DEFAULT_SPLIT, SplitRule
from quillprint.operators.vocabulary import unpack_sparse_vectors
from quillprint.sources.tables import create_local_df
from quillprint.sources.workspace import materialize

# Each task returns one gradient per epoch, so this bounds the data collected to the driver.
MAX_TASKS = 128


def compute_loss_curve(
    vectors: DataFrame,
    n_features: int,
    n_epochs: int = 10,
    step_size: float = 2.0,
    split: SplitRule = DEFAULT_SPLIT,
) -> DataFrame:
    """Return ``(pass_no, train_loss, test_loss)`` for a cohort's vectors from ``Vocabulary.vectorize``.

    Weights are initialized to 0 and not regularized. Test reviews by authors with no training reviews are skipped.
    """
    spark = vectors.sparkSession
    is_training = split.is_training()
    authors = sorted(
        row.reviewer_id
        for row in vectors.where(is_training).select("reviewer_id").distinct().collect()
    )
    curve = []
    if authors:
        labels = broadcast(
            create_local_df(spark, enumerate(authors), "label int, reviewer_id string")
        )
        labelled = unpack_sparse_vectors(vectors).join(labels, "reviewer_id")
        examples = materialize(
            labelled.select(
                "indices", "values", "label", is_training.alias("is_training")
            )
        )
        weights = np.zeros((n_features + 1, len(authors)))
        for epoch in range(n_epochs + 1):
            train_loss, test_loss, gradient = _compute_loss_and_gradient(
                examples.coalesce(MAX_TASKS), weights
            )
            curve.append((epoch, train_loss, test_loss))
            weights = weights - step_size * gradient
    return create_local_df(
        spark, curve, "pass_no int, train_loss double, test_loss double"
    )


def _compute_loss_and_gradient(
    examples: DataFrame, weights: np.ndarray
) -> tuple[float, float | None, np.ndarray]:
    """Return the mean training and test losses and the training gradient. The last weight row holds the intercepts."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum(
            (_compute_batch_sums(batch, weights) for batch in batches),
            np.zeros(4 + weights.size),
        )
        yield pa.record_batch({"sums": pa.array([sums])})

    partial_sums = examples.mapInArrow(sum_partition, "sums array<double>").toArrow()[
        "sums"
    ]
    sums = np.stack(partial_sums.to_numpy()).sum(axis=0)
    n_train, train_loss, n_test, test_loss = sums[:4].tolist()
    return (
        train_loss / n_train,
        test_loss / n_test if n_test else None,
        sums[4:].reshape(weights.shape) / n_train,
    )


def _compute_batch_sums(batch: pa.RecordBatch, weights: np.ndarray) -> np.ndarray:
    """Return a batch's sums as ``[n_train, train_loss, n_test, test_loss, *flattened_gradient]``."""
    inputs = to_dense_matrix(batch["indices"], batch["values"], len(weights))
    inputs[:, -1] = 1.0
    label_indices = np.arange(len(batch)), batch["label"].to_numpy()
    train_mask = batch["is_training"].to_numpy(zero_copy_only=False)

    logits = inputs @ weights
    logits -= logits.max(axis=1, keepdims=True)
    exp_logits = np.exp(logits)
    normalizers = exp_logits.sum(axis=1)
    losses = np.log(normalizers) - logits[label_indices]
    errors = exp_logits / normalizers[:, None]
    errors[label_indices] -= 1.0
    loss_stats = [
        train_mask.sum(),
        losses[train_mask].sum(),
        (~train_mask).sum(),
        losses[~train_mask].sum(),
    ]
    return np.concatenate(
        [loss_stats, (inputs[train_mask].T @ errors[train_mask]).ravel()]
    )
