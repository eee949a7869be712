"""Feature assembly for the purchase classifiers.

String and weekday columns are categorical: each gets a ``StringIndexer``
(values in code-point order, nulls and unseen values in one extra "unknown"
level). The linear model one-hot encodes them. For tree learners each level
becomes its rank by purchase share on the rows that the trees are fitted on, so
one cut separates likely from unlikely levels; this holds for few and many rows
alike. Numeric columns pass through.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE_CATEGORICAL = ["brand", "event_weekday", "category_code_level1", "category_code_level2"]
NUMERIC = ["price", "activity_count"]
LABEL = "is_purchased"


@dataclass(frozen=True)
class FeatureSpec:
    categorical: tuple[str, ...]
    numeric: tuple[str, ...] = tuple(NUMERIC)
    label: str = LABEL

    @property
    def predictors(self) -> list[str]:
        return [*self.categorical, *self.numeric]


WITH_RFM = FeatureSpec(tuple(BASE_CATEGORICAL + ["RFM_label"]))
WITHOUT_RFM = FeatureSpec(tuple(BASE_CATEGORICAL))


def indexers(spec: FeatureSpec) -> list[StringIndexer]:
    return [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep",
                          stringOrderType="alphabetAsc") for c in spec.categorical]


def fit_indexers(df: DataFrame, spec: FeatureSpec) -> PipelineModel:
    """Fit the category vocabularies on ``df`` (training rows)."""
    return Pipeline(stages=indexers(spec)).fit(df)


def category_bins(index_model: PipelineModel) -> int:
    """``maxBins`` that keeps every level of the widest categorical column apart (its levels plus unknown)."""
    return max([32] + [len(stage.labels) + 2 for stage in index_model.stages])


def purchase_share_ranks(rows: DataFrame, spec: FeatureSpec) -> list:
    """Stages that add ``<col>_rank``: the level's rank by mean ``label`` in ``rows``, then by value; unknown ranks last.

    The vocabularies come from the shop's catalogue, so their levels fit on the driver, as the indexers' do.
    """
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in spec.categorical]))
    shares = (rows.select("label", stacked.alias("x")).where("x.value is not null").groupBy("x.column", "x.value")
              .agg(F.avg("label").alias("share")).collect())
    ordered = [[r["value"] for r in sorted(shares, key=lambda r: (r["share"], r["value"])) if r["column"] == c] for c in spec.categorical]
    ranker = StringIndexerModel.from_arrays_of_labels(
        ordered, inputCols=list(spec.categorical), outputCols=[f"{c}_level" for c in spec.categorical], handleInvalid="keep")
    # Adding zero sheds the column's nominal description, so the trees read a number.
    plain = ", ".join(f"{c}_level + 0D AS {c}_rank" for c in spec.categorical)
    return [ranker, SQLTransformer(statement=f"SELECT *, {plain} FROM __THIS__")]


def tree_assembler(spec: FeatureSpec) -> VectorAssembler:
    return VectorAssembler(inputCols=[f"{c}_rank" for c in spec.categorical] + list(spec.numeric),
                           outputCol="features", handleInvalid="keep")


def linear_stages(spec: FeatureSpec) -> list:
    """One-hot indicators for categories (unknown level kept) and raw numerics."""
    onehot = OneHotEncoder(inputCols=[f"{c}_idx" for c in spec.categorical],
                           outputCols=[f"{c}_vec" for c in spec.categorical],
                           dropLast=False, handleInvalid="keep")
    assemble = VectorAssembler(inputCols=[f"{c}_vec" for c in spec.categorical] + list(spec.numeric),
                               outputCol="features", handleInvalid="keep")
    return [onehot, assemble]
