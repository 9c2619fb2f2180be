"""A logistic regression baseline on the numeric features, for comparison with the boosted trees."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitwatch.errors import DataError, MissingInputError
from remitwatch.functions.arithmetic import sigmoid, signed_log
from remitwatch.models.boosted_trees import SCORE, require_columns
from remitwatch.operators.inputs import LABEL, NUMERIC_FEATURES
from remitwatch.storage import read_json, session_settings, write_json

# L2 regularisation strength: the objective is mean log loss + REG_PARAM * sum of squared coefficients.
REG_PARAM = 0.005

# The JVM does not JIT-compile methods over this many bytes, and codegen would fuse the log transforms into one.
_CODEGEN_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def _standardise(
    features: Sequence[str], means: Sequence[float], scales: Sequence[float]
) -> list[Column]:
    return [
        (signed_log(F.col(name)) - mean) * scale
        for name, mean, scale in zip(features, means, scales)
    ]


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression on signed-log features. Each scale is 1 / stddev, or 0 for a constant feature."""

    inputs: list[str]
    means: list[float]
    scales: list[float]
    weights: list[float]
    intercept: float

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str] = NUMERIC_FEATURES,
        penalty: float = REG_PARAM,
    ) -> "LogisticModel":
        require_columns(df, [LABEL, *features])
        if df.select(LABEL).distinct().count() < 2:
            raise DataError(
                "The fit period must hold both fraud and legitimate transfers"
            )
        logs = df.select(
            array_to_vector(
                F.array(*(signed_log(F.col(name)) for name in features))
            ).alias("logs")
        )
        with session_settings(df.sparkSession, _CODEGEN_CONF):
            (summary,) = logs.agg(
                Summarizer.metrics("mean", "std", "min", "max").summary(F.col("logs"))
            ).first()
        means = summary.mean.toArray().tolist()
        feature_stats = zip(summary.std.toArray().tolist(), summary.min, summary.max)
        scales = [1 / std if low < high else 0.0 for std, low, high in feature_stats]
        vectors = df.select(
            array_to_vector(F.array(*_standardise(features, means, scales))).alias(
                "features"
            ),
            LABEL,
        )
        # MLlib halves the L2 penalty, and by default would standardise the features again before applying it.
        estimator = LogisticRegression(
            labelCol=LABEL,
            regParam=2 * penalty,
            standardization=False,
            tol=1e-9,
            maxIter=1000,
        )
        with session_settings(df.sparkSession, _CODEGEN_CONF):
            model = estimator.fit(vectors)
        return cls(
            list(features),
            means,
            scales,
            model.coefficients.toArray().tolist(),
            model.intercept,
        )

    def score(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.inputs)
        factors = [scale * weight for scale, weight in zip(self.scales, self.weights)]
        return df.withColumn(
            SCORE,
            sigmoid(
                sum(_standardise(self.inputs, self.means, factors), self.intercept)
            ),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LogisticModel":
        params = read_json(spark, path)
        if params is None:
            raise MissingInputError(f"No baseline is saved at {path}")
        return cls(**params)
