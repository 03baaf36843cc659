"""Quality scores from a regularised quadratic discriminant over document statistics.

Each class, good and bad, is a normal density over transformed counts with a
covariance of its own, shrunk towards the common one. A text's score comes from
the difference of its two log densities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.llm.text_statistics import count_texts, shares

# Labelled rows that the model is fitted on, at most.
SAMPLE_ROWS = 40_000
# Weight of the common covariance in each class's own.
SHRINKAGE = 0.3
# Log densities are divided by this, as the statistics aren't independent of each other.
TEMPERATURE = 4.0
GOOD_SCORE = 0.7


@dataclass
class QuadraticDiscriminant:
    """Per class: mean, inverse Cholesky factor of the covariance, log determinant and log prior."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fit(cls, moments: dict[int, np.ndarray], shrinkage: float = SHRINKAGE) -> QuadraticDiscriminant:
        """Build the classes from sums of (1, x) times (1, x), one matrix per label."""
        total = sum(moments.values())
        centre = total[0, 1:] / total[0, 0]
        common = total[1:, 1:] / total[0, 0] - np.outer(centre, centre)
        means, factors, offsets = [], [], []
        for label in (0, 1):
            m = moments[label]
            mean = m[0, 1:] / m[0, 0]
            own = m[1:, 1:] / m[0, 0] - np.outer(mean, mean)
            covariance = (1 - shrinkage) * own + shrinkage * common + 1e-6 * np.eye(len(mean))
            root = np.linalg.cholesky(covariance)
            means.append(mean)
            factors.append(np.linalg.inv(root))
            offsets.append(np.log(m[0, 0] / total[0, 0]) * TEMPERATURE - np.log(np.diag(root)).sum())
        return cls(np.stack(means), np.stack(factors), np.array(offsets))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of a good text, 0 to 1."""
        bad, good = (self.offsets[k] - 0.5 * (((rows - self.means[k]) @ self.factors[k].T) ** 2).sum(axis=1) for k in (0, 1))
        return 1 / (1 + np.exp(np.clip((bad - good) / TEMPERATURE, -500, 500)))


def held_out(doc_id: Column) -> Column:
    """True for the quarter of ids kept out of training: CRC-32 of the id's digits leaves 2 when divided by 4."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def fit_quality(documents: DataFrame, labels: DataFrame) -> QuadraticDiscriminant | None:
    """Fit on labelled documents that aren't held out; None unless both labels occur.

    Uses at most ``SAMPLE_ROWS`` labelled rows, the same ones in every run.
    """
    def moments(batches):
        for batch in batches:
            label = batch.column("quality").to_numpy(zero_copy_only=False)
            for row, counts in count_texts(batch.column("text")):
                x = np.hstack([np.ones((len(counts), 1)), shares(counts)])
                own = label[row:row + len(x)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([0, 1]), pa.array([(x[own == k].T @ x[own == k]).ravel() for k in (0, 1)],
                                                pa.list_(pa.float64()))], ["label", "sums"])

    marked = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int")).distinct()
    marked = marked.where(~held_out(F.col("doc_id"))).orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(SAMPLE_ROWS)
    rows = documents.select("doc_id", "text").join(F.broadcast(marked), "doc_id").select("quality", "text")
    sums = (rows.mapInArrow(moments, "label long, sums array<double>")
            .select("label", F.posexplode("sums").alias("at", "x")).groupBy("label", "at").agg(F.sum("x").alias("x"))
            .orderBy("label", "at").toPandas())
    found = {int(k): part["x"].to_numpy() for k, part in sums.groupby("label")}
    found = {k: x.reshape(int(len(x) ** 0.5), -1) for k, x in found.items() if x[0] > 0}
    return QuadraticDiscriminant.fit(found) if len(found) == 2 else None


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document: ``(doc_id, held_out, score, predicted)``, one row per input row.

    ``predicted`` is 1 from a score of 0.7. A null text is scored as an empty
    one. Without labels of both kinds every score is 0.5.
    """
    model = fit_quality(documents, labels)

    def score(batches):
        for batch in batches:
            for row, counts in count_texts(batch.column("text")):
                scores = model.score(shares(counts)) if model else np.full(len(counts), 0.5)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(counts)), pa.array(scores)],
                                                 ["doc_id", "score"])

    scored = documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
