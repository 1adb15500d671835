"""Evaluation metrics. All use sums and counts, allowing partial aggregation before the shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Clip probabilities this far from 0 and 1 so that a confidently wrong prediction has a finite loss.
PROBABILITY_EPSILON = 1e-7


def threshold_prediction(probability: Column, threshold: float = 0.5) -> Column:
    """Return 1 if the probability is strictly above the threshold, otherwise 0."""
    return (probability > threshold).cast("int")


def directional_accuracy(label: Column, prediction: Column) -> Column:
    """Compute the fraction of predictions that match their label."""
    return F.avg((label == prediction).cast("int"))


def confusion_counts(label: Column, prediction: Column) -> dict[str, Column]:
    """Compute confusion matrix counts, with 1 as the positive class."""
    cells = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
    return {
        name: F.count_if((label == y_true) & (prediction == y_pred))
        for name, (y_true, y_pred) in cells.items()
    }


def f1_score(label: Column, prediction: Column) -> Column:
    """Compute the F1 score for class 1; return 0 if that class is neither present nor predicted."""
    counts = confusion_counts(label, prediction)
    twice_tp = 2 * counts["tp"]
    return F.coalesce(
        F.try_divide(twice_tp, twice_tp + counts["fp"] + counts["fn"]), F.lit(0.0)
    )


def _cross_entropy(label: Column, probability: Column) -> Column:
    clipped = F.least(
        F.greatest(probability, F.lit(PROBABILITY_EPSILON)),
        F.lit(1 - PROBABILITY_EPSILON),
    )
    return F.when(
        probability.isNotNull(),
        -F.log(F.when(label == 1, clipped).when(label == 0, 1 - clipped)),
    )


def log_loss(
    label: Column, probability: Column, weight: Column | None = None
) -> Column:
    """Compute the mean binary cross-entropy, optionally weighted."""
    loss = _cross_entropy(label, probability)
    if weight is None:
        return F.avg(loss)
    return F.try_divide(F.sum(weight * loss), F.sum(F.when(loss.isNotNull(), weight)))


def balanced_log_loss(label: Column, probability: Column) -> Column:
    """Compute the macro-averaged cross-entropy over the classes present."""
    loss = _cross_entropy(label, probability)
    down_loss, up_loss = (F.avg(F.when(label == value, loss)) for value in (0, 1))
    return F.coalesce((down_loss + up_loss) / 2, down_loss, up_loss)


def mean_squared_error(actual: Column, predicted: Column) -> Column:
    error = predicted - actual
    return F.avg(error * error)
