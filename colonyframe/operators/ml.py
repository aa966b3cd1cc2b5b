"""Models fitted on the cluster.

``fit_regression`` is ordinary least squares with one feature, computed with Spark's built-in
regression aggregates (``regr_slope``, ``regr_intercept``, ``regr_r2``): one distributed pass,
exact, no iterative solver. ``fit_random_forest`` trains MLlib's random forest with a fixed seed
and scores its own training rows.

``linear_model`` and ``forest_model`` return fitted models over any number of features. They can be applied
to other tables, saved and loaded::

    model = forest_model(flowers, MEASURES, "species")
    model.write().overwrite().save("s3a://bucket/models/species")
    PipelineModel.load("s3a://bucket/models/species").transform(new_flowers)      # adds ``prediction``
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEASURES = ("sepal_length", "sepal_width", "petal_length", "petal_width")


def _assembler(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="_features", handleInvalid="skip")


def _tidy(*columns: str) -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT * EXCEPT ({', '.join(columns)}) FROM __THIS__")


def linear_model(df: DataFrame, features: Sequence[str], label: str) -> PipelineModel:
    """Least squares over all ``features``, without regularisation. Rows with a null are left out of the fit;
    when the model is applied, rows that lack a feature are left out too. The coefficients are those of
    ``model.stages[1]``."""
    regression = LinearRegression(featuresCol="_features", labelCol=label, solver="normal")
    rows = df.dropna(subset=[*features, label])
    fitted = Pipeline(stages=[_assembler(features), regression]).fit(rows)
    return PipelineModel([*fitted.stages, _tidy("_features")])


def forest_model(df: DataFrame, features: Sequence[str], label: str, num_trees: int = 20, max_depth: int = 5,
                 seed: int = 42) -> PipelineModel:
    """A random forest that predicts the text in ``label``. Rows with a null are left out, as above. Equal
    rows in equal partitions and an equal seed give the same model."""
    rows = df.dropna(subset=[*features, label])
    labels = StringIndexer(inputCol=label, outputCol="_label", stringOrderType="alphabetAsc").fit(rows)
    forest = RandomForestClassifier(featuresCol="_features", labelCol="_label", predictionCol="_index",
                                    rawPredictionCol="_raw", probabilityCol="_probability", numTrees=num_trees,
                                    maxDepth=max_depth, seed=seed)
    fitted = Pipeline(stages=[_assembler(features), forest]).fit(labels.transform(rows))
    names = IndexToString(inputCol="_index", outputCol="prediction", labels=labels.labels)
    return PipelineModel([*fitted.stages, names, _tidy("_features", "_raw", "_probability", "_index")])


def fit_regression(df: DataFrame, feature: str = "sepal_length",
                   label: str = "petal_length") -> DataFrame:
    """n, slope, intercept and r2 of ``label = intercept + slope * feature`` (OLS)."""
    x, y = F.col(feature).cast("double"), F.col(label).cast("double")
    rows = df.filter(x.isNotNull() & y.isNotNull())
    return rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_r2(y, x).alias("r2"))


def fit_random_forest(df: DataFrame, features: list[str] | None = None, label: str = "species",
                      num_trees: int = 20, seed: int = 42, max_depth: int = 5) -> DataFrame:
    """Per label: training rows, rows predicted as that label, and accuracy on training rows."""
    features = features or list(MEASURES)
    rows = df.dropna(subset=features + [label])
    indexer = StringIndexer(inputCol=label, outputCol="_label", stringOrderType="alphabetAsc")
    assembler = VectorAssembler(inputCols=features, outputCol="_features")
    forest = RandomForestClassifier(featuresCol="_features", labelCol="_label",
                                    predictionCol="_prediction", numTrees=num_trees,
                                    maxDepth=max_depth, seed=seed)
    model = Pipeline(stages=[indexer, assembler, forest]).fit(rows)
    scored = model.transform(rows)
    return scored.groupBy(F.col(label).alias("species")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("_prediction") == F.col("_label")).alias("correct"),
    ).withColumn("accuracy", (F.col("correct") / F.col("n")).cast("double"))
