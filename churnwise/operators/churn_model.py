"""A fitted churn model together with the feature preparation that it was fitted on.

Kept in one place, the two cannot come apart: a model is saved as a folder of small tables
and gives the same scores when it is loaded, in another session too.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators.features import FeaturePlan, Imputer, Indicators, StandardScaler
from churnwise.operators.forest import Forest
from churnwise.operators.models import LogitFit


@dataclass(frozen=True)
class ChurnModel:
    """A logistic model or a forest, with its feature plan."""

    plan: FeaturePlan
    fitted: LogitFit | Forest

    def score(self, customers: DataFrame, keep: Sequence[str], out: str = "churn_probability") -> DataFrame:
        """``keep`` and the churn probability of every row of ``customers``."""
        if isinstance(self.fitted, Forest):
            return self.fitted.score(customers, keep, out=out, plan=self.plan)
        z = self.plan.linear(self.fitted.intercept, self.fitted.weights.tolist())
        return self.plan.prepared(customers).select(*keep, (F.lit(1.0) / (F.lit(1.0) + F.exp(-z))).alias(out))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to the new folder ``path``."""
        plan = json.dumps(asdict(self.plan))
        if isinstance(self.fitted, Forest):
            self.fitted.save(spark, path)
            row = ("forest", plan, None, None)
        else:
            row = ("logistic", plan, self.fitted.intercept, self.fitted.weights.tolist())
        # Written last: a folder without it holds no whole model.
        spark.createDataFrame([row], "kind string, plan string, intercept double, weights array<double>").write.parquet(f"{path}/model")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ChurnModel:
        row = spark.read.parquet(f"{path}/model").first()
        saved = json.loads(row.plan)
        scaler = saved["scaler"] and StandardScaler({c: tuple(v) for c, v in saved["scaler"]["stats"].items()})
        plan = FeaturePlan(saved["numeric"], Indicators(**saved["indicators"]), saved["imputer"] and Imputer(**saved["imputer"]), scaler)
        if row.kind == "forest":
            return cls(plan, Forest.load(spark, path))
        return cls(plan, LogitFit(row.intercept, np.array(row.weights), 0))
