"""Score document quality by co-training (Blum and Mitchell, 1998).

One classifier uses a page's content and another its metadata. In each round, both score all
unlabelled documents, and each one's most confident predictions become pseudo-labels for the other.
Finally, both are calibrated on held-out labelled rows and combined.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatwarden.llm.arrays import mix64
from chatwarden.llm.quality_views import VIEWS, extract_views, view_matrix
from chatwarden.llm.tasks import Batches, Columns, derive_columns, map_partitions
from chatwarden.llm.training import labelled_sample, minimise, sigmoid
from chatwarden.operators.frames import lookup_join
from chatwarden.operators.scans import add_exclusive_prefix_sum
from chatwarden.sources.scratch import materialize, temporary_table, workspace

logger = logging.getLogger(__name__)

# One in this many labelled rows is held out for calibration.
_CALIBRATION_SHARE = 4
# Sample weight of a pseudo-label relative to a true label.
_PSEUDO_LABEL_WEIGHT = 0.25
_CHUNK_BYTES = 4 * 1024**2


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters.

    Training starts from at most `rows_per_class` labelled rows per class. In each of `rounds`, each
    classifier pseudo-labels its most confident rows with a probability of at least
    `min_confidence`. Their number is capped by both `rows_per_round` and the labelled row count,
    and split by the class proportions. These settings bound the data collected to the driver.
    """

    rows_per_class: int = 3000
    rounds: int = 3
    rows_per_round: int = 500
    min_confidence: float = 0.9


@dataclass(frozen=True)
class Logistic:
    """A binary logistic regression classifier."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, features: np.ndarray, targets: np.ndarray, sample_weights: np.ndarray
    ) -> "Logistic":
        """Fit logistic regression with a Gaussian prior on the weights of standardised features."""
        mean = features.sum(axis=0) / max(len(features), 1)
        # The epsilon avoids amplifying noise in near-constant features.
        std = np.sqrt(
            ((features - mean) ** 2).sum(axis=0) / max(len(features), 1) + 1e-3
        )
        inputs = np.column_stack([(features - mean) / std, np.full(len(features), 3.0)])

        def objective(coefs: np.ndarray) -> tuple[float, np.ndarray]:
            logits = inputs @ coefs
            loss = (
                sample_weights @ (np.logaddexp(0, logits) - targets * logits)
                + coefs @ coefs / 2
            )
            return loss, (sample_weights * (sigmoid(logits) - targets)) @ inputs + coefs

        coefs = minimise(objective, inputs.shape[1], tolerance=1e-4)
        weights = coefs[:-1] / std
        return cls(weights, 3.0 * coefs[-1] - mean @ weights)

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of label 1 for each row."""
        return features @ self.weights + self.bias


@dataclass(frozen=True)
class QualityModel:
    """A calibrated classifier per view, and a stacking classifier over their log-odds."""

    views: dict[str, Logistic]
    combination: Logistic

    def scores(self, batch: pa.RecordBatch) -> Columns:
        """Return the per-view and combined probabilities of good quality."""
        logits = _view_logits(self.views, batch)
        return [*sigmoid(logits.T), sigmoid(self.combination.logits(logits))]


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    metadata_fields: Sequence[str] = ("source", "lang"),
    plan: CoTrainingConfig | None = None,
) -> DataFrame:
    """Return probabilities of good quality as `(doc_id, content_score, metadata_score, score)`.

    `documents` has `doc_id`, `text` and the `metadata_fields`; `labels` has `doc_id` and `label`,
    1 for good and 0 for poor. Each text is read once, without truncation.

    Null text is treated as empty, a null field as its own category, and a null label as unlabelled.
    Without labelled rows every score is 0.5. Pseudo-labelling breaks confidence ties by `doc_id`.
    Every row is scored, including duplicates and rows with a null id. Other columns are ignored.
    """
    with temporary_table(extract_views(documents, metadata_fields), "views") as views:
        model = co_train(views, labels, plan or CoTrainingConfig())
        derived_schema = "content_score double, metadata_score double, score double"
        scores = derive_columns(
            views, model.scores, derived_schema, ["doc_id"], "content", _CHUNK_BYTES
        )
        return materialize(scores, "quality")


def co_train(
    views: DataFrame, labels: DataFrame, plan: CoTrainingConfig
) -> QualityModel:
    """Co-train on the materialized output of `extract_views`, which is rescanned every round."""
    valid_labels = labels.filter(F.col("label").isin(0, 1))
    sample = labelled_sample(
        views, valid_labels, "doc_id", plan.rows_per_class
    ).toArrow()
    sample = sample.sort_by([("doc_id", "ascending"), ("label", "ascending")])
    used_ids = sample["doc_id"].to_numpy()
    is_calibration = mix64(used_ids.astype(np.uint64)) % _CALIBRATION_SHARE == 0
    train_set = sample.filter(~is_calibration)
    targets, weights = _labels_and_weights(train_set)
    training_data = {
        view: [(view_matrix(train_set, view), targets, weights)] for view in VIEWS
    }
    classifiers = _fit_views(training_data)
    class_priors = np.bincount(targets, weights, 2) / max(len(train_set), 1)
    quotas = (
        np.ceil(class_priors * min(plan.rows_per_round, len(train_set)))
        .astype(int)
        .tolist()
    )
    for round_no in range(plan.rounds if len(train_set) else 0):
        selected = _select_most_confident_rows(
            views, classifiers, used_ids, quotas, plan.min_confidence
        )
        logger.info(
            "co-training round %d passes on %d rows", round_no + 1, len(selected)
        )
        used_ids = np.append(used_ids, selected["doc_id"].to_numpy())
        for view in VIEWS:
            pseudo_rows = selected.filter(selected["teacher"].to_numpy() != view)
            pseudo_weights = np.full(len(pseudo_rows), _PSEUDO_LABEL_WEIGHT)
            batch = (
                view_matrix(pseudo_rows, view),
                pseudo_rows["label"].to_numpy(),
                pseudo_weights,
            )
            training_data[view].append(batch)
        classifiers = _fit_views(training_data)
    return _calibrate(classifiers, sample.filter(is_calibration))


def _labels_and_weights(sample: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the labels, and sample weights with mean 1 that restore the true class proportions."""
    weights = sample["weight"].to_numpy()
    return sample["label"].to_numpy(), weights * len(weights) / max(weights.sum(), 1)


def _fit_views(training_data: dict[str, list[tuple]]) -> dict[str, Logistic]:
    return {
        view: Logistic.fit(*map(np.concatenate, zip(*batches, strict=True)))
        for view, batches in training_data.items()
    }


def _view_logits(
    classifiers: dict[str, Logistic], rows: pa.RecordBatch | pa.Table
) -> np.ndarray:
    return np.column_stack(
        [classifiers[view].logits(view_matrix(rows, view)) for view in VIEWS]
    )


def _select_most_confident_rows(
    views: DataFrame,
    classifiers: dict[str, Logistic],
    used_ids: np.ndarray,
    quotas: list[int],
    min_confidence: float,
) -> pa.Table:
    """Return the most confident unused rows per teacher view and label, up to the label's quota."""

    def select_candidates(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            is_unused = ~np.isin(doc_ids, used_ids)
            for view, logits in zip(
                VIEWS, _view_logits(classifiers, batch).T, strict=True
            ):
                for label, margins in enumerate(np.round([-logits, logits], 9)):
                    eligible = np.flatnonzero(
                        is_unused & (sigmoid(margins) >= min_confidence)
                    )
                    top_k = eligible[
                        np.lexsort([doc_ids[eligible], -margins[eligible]])[
                            : quotas[label]
                        ]
                    ]
                    key_arrays = [
                        pa.repeat(value, len(top_k)) for value in (view, label)
                    ]
                    yield [*batch.take(top_k).columns, *key_arrays, -margins[top_k]]

    schema = f"{views.schema.toDDL()}, teacher string, label int, doubt double"
    candidates = map_partitions(
        views.filter(F.isnotnull("doc_id")), select_candidates, schema
    )
    # Candidates grow with the corpus, so rank with a range-partitioned sort, not a task per group.
    group_keys = ["teacher", "label"]
    with workspace(views.sparkSession, "proposals") as store:
        sort_keys = [*group_keys, "doubt", "doc_id"]
        ranked = add_exclusive_prefix_sum(
            store(candidates), sort_keys, F.lit(1), "place", store
        )
        min_ranks = ranked.groupBy(*group_keys).agg(F.min("place").alias("first"))
        within_quota = F.col("place") - F.col("first") < F.lit(quotas)[F.col("label")]
        return (
            lookup_join(ranked, min_ranks, group_keys, "inner")
            .filter(within_quota)
            .toArrow()
            .sort_by("place")
        )


def _calibrate(
    classifiers: dict[str, Logistic], calibration_set: pa.Table
) -> QualityModel:
    """Platt-scale each view, then fit the stacking classifier on the calibrated logits."""
    targets, weights = _labels_and_weights(calibration_set)
    calibrated = {}
    for view, logits in zip(
        VIEWS, _view_logits(classifiers, calibration_set).T, strict=True
    ):
        platt = Logistic.fit(logits[:, None], targets, weights)
        base = classifiers[view]
        slope = platt.weights[0]
        calibrated[view] = Logistic(
            slope * base.weights, slope * base.bias + platt.bias
        )
    return QualityModel(
        calibrated,
        Logistic.fit(_view_logits(calibrated, calibration_set), targets, weights),
    )
