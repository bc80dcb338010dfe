"""A regression model of a numeric column, trained and applied with Spark ML.

Categorical inputs are indexed (unseen values get their own slot) and
one-hot encoded; missing numeric inputs are imputed with the training mean;
the model is a lightly regularised linear regression.  Training and scoring
are distributed Spark jobs.

``least_squares`` fits a few whole-number inputs exactly, from sums over all rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessel.operators.analytics import exact_sum


def fit_regressor(
    train: DataFrame,
    label: str,
    numeric: Sequence[str],
    categorical: Sequence[str],
    reg: float = 0.01,
) -> PipelineModel:
    """Fit imputer, encoders and a linear regression on rows with a label."""
    rows = train.where(F.col(label).isNotNull())
    rows = rows.select(
        *[F.col(c).cast("double").alias(c) for c in numeric],
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in categorical],
        F.col(label).cast("double").alias(label),
    )
    imputed = [f"{c}_filled" for c in numeric]
    indexed = [f"{c}_index" for c in categorical]
    encoded = [f"{c}_onehot" for c in categorical]
    stages = [
        Imputer(inputCols=list(numeric), outputCols=imputed, strategy="mean"),
        StringIndexer(inputCols=list(categorical), outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=imputed + encoded, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol=label, regParam=reg, elasticNetParam=0.0,
                         predictionCol="prediction"),
    ]
    return Pipeline(stages=stages).fit(rows)


def predict(model: PipelineModel, df: DataFrame, keep: Sequence[str], numeric: Sequence[str],
            categorical: Sequence[str]) -> DataFrame:
    """Score every row of ``df``; returns the ``keep`` columns and ``prediction``.

    ``keep`` must not name a model input.
    """
    prepared = df.select(
        *keep,
        *[F.col(c).cast("double").alias(c) for c in numeric],
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in categorical],
    )
    return model.transform(prepared).select(*keep, "prediction")


def least_squares(df: DataFrame, label: str, inputs: Sequence[str]) -> tuple[int, list[float] | None, float | None]:
    """(rows, [intercept, one effect per input], r squared) of an ordinary least-squares fit.

    ``inputs`` are whole-number columns; no column holds nulls.  The numbers are
    None if several choices fit equally well, r squared if the label is constant.
    One aggregate gives all sums; the driver solves the few equations in fractions,
    so whether they have one solution is not a matter of rounding.
    """
    y = F.col(label)
    whole = {c: F.col(c).cast("decimal(19,0)") for c in inputs}
    products = {(a, b): F.sum(whole[a] * whole[b]) for i, a in enumerate(inputs) for b in inputs[i:]}
    row = df.agg(
        F.count(F.lit(1)), F.min(y), F.max(y), exact_sum(y), exact_sum(y * y),
        *(F.sum(c) for c in whole.values()), *(exact_sum(F.col(c) * y) for c in inputs), *products.values(),
    ).first()
    n, low, high, *sums = row
    if not n:
        return 0, None, None
    k = len(inputs)
    y_sum, y_squares, *rest = map(Fraction, sums)
    x_sum, xy, xx = rest[:k], rest[k : 2 * k], dict(zip(products, rest[2 * k :], strict=True))
    spread = [[n * xx[min((a, b), (b, a), key=lambda p: p not in xx)] - x_sum[i] * x_sum[j] for j, b in enumerate(inputs)]
              for i, a in enumerate(inputs)]
    shared = [n * xy[i] - x_sum[i] * y_sum for i in range(k)]
    left, right = [r[:] for r in spread], shared[:]
    # An input that the others determine has nothing left on the diagonal; it gets no effect.
    free = []
    for i in range(k):
        if left[i][i] == 0:
            free.append(i)
            continue
        for j in range(k):
            if j != i:
                share = left[j][i] / left[i][i]
                left[j] = [p - share * q for p, q in zip(left[j], left[i], strict=True)]
                right[j] -= share * right[i]
    effects = [Fraction(0) if i in free else right[i] / left[i][i] for i in range(k)]
    explained = sum(e * s for e, s in zip(effects, shared, strict=True))
    fit = None if low == high else float(explained / (n * y_squares - y_sum**2))
    intercept = (y_sum - sum(e * s for e, s in zip(effects, x_sum, strict=True))) / n
    return n, None if free else [float(v) for v in (intercept, *effects)], fit
