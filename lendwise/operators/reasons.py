"""Why a loan has its score: the contribution of each feature to the default model's log-odds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.functions.parsing import finite_or_null
from lendwise.operators.model import FittedModel

TOP_REASONS = 3


def contribution_columns(model: FittedModel) -> dict[str, Column]:
    """For each feature, the change in log-odds from a typical loan's value to the row's own.

    A typical loan has the median of every numeric feature and the mode of every categorical
    one. A missing value contributes 0, and a level that the model doesn't know counts as having
    no weight.
    """
    pre, found = model.preprocessing, {}
    weights = dict(zip(pre.terms(), model.beta))
    for f in pre.numeric:
        slope = weights[f"num:{f}"] / pre.scales[f]
        found[f] = F.coalesce((finite_or_null(f) - pre.medians[f]) * slope, F.lit(0.0))
    for f in pre.categorical:
        level = F.create_map(*[F.lit(x) for lv in pre.levels[f] for x in (lv, weights[f"{f}={lv}"])])
        own = F.coalesce(F.element_at(level, F.col(f)), F.lit(0.0)) - weights[f"{f}={pre.modes[f]}"]
        found[f] = F.when(F.col(f).isNotNull(), own).otherwise(0.0)
    return found


def score_reasons(dataset: DataFrame, model: FittedModel, top: int = TOP_REASONS) -> DataFrame:
    """Up to ``top`` features per loan that raise its score most: ``loan_id``, ``rank``, ``feature``, ``contribution``.

    Only contributions above 0 appear; equal ones rank by feature name. All features of a row
    are compared inside it, so nothing is shuffled.
    """
    reasons = F.array(*[F.struct((-c).alias("lowered"), F.lit(f).alias("feature")) for f, c in contribution_columns(model).items()])
    raising = F.slice(F.array_sort(F.filter(reasons, lambda r: r["lowered"] < 0)), 1, top)
    ranked = dataset.select("loan_id", F.posexplode(raising).alias("place", "reason"))
    return ranked.select("loan_id", (F.col("place") + 1).alias("rank"), "reason.feature", (-F.col("reason.lowered")).alias("contribution"))
