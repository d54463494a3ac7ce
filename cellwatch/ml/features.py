"""Training rows, category indexing and the feature vector."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cellwatch.operators.quality import drop_null_any

PREDICTORS = ["SignalStrength", "CallDropRate", "DataTransferSpeed", "Region", "CustomerSatisfaction"]
TARGET = "ComplaintType"
# Vector order: the three measures, the region index, then satisfaction; unscaled.
FEATURE_INPUTS = ["SignalStrength", "CallDropRate", "DataTransferSpeed", "RegionIndex", "CustomerSatisfaction"]
# Display names of the vector slots.
FEATURE_NAMES = ["SignalStrength", "CallDropRate", "DataTransferSpeed", "Region", "CustomerSatisfaction"]
N_FEATURES = len(FEATURE_INPUTS)


def select_features(silver: DataFrame) -> DataFrame:
    """Fully non-NULL silver rows projected to the five predictors and the target."""
    return drop_null_any(silver).select(*PREDICTORS, TARGET)


def indexer(input_cols: list[str], output_cols: list[str]) -> StringIndexer:
    """Index by descending frequency, ties in ascending value order; one scan for all columns.

    Values not seen while fitting go to one extra index (the number of
    fitted values), so scoring never fails on a new category.
    """
    return StringIndexer(
        inputCols=input_cols, outputCols=output_cols, stringOrderType="frequencyDesc", handleInvalid="keep"
    )


def feature_pipeline() -> Pipeline:
    """Region and target indexing plus vector assembly, fitted as one unit."""
    return Pipeline(
        stages=[
            indexer(["Region", TARGET], ["RegionIndex", "label"]),
            VectorAssembler(inputCols=FEATURE_INPUTS, outputCol="features"),
        ]
    )


def fit_encoding(training: DataFrame) -> PipelineModel:
    """Fit the encoding on training rows (category counts are aggregated, labels kept)."""
    return feature_pipeline().fit(training)


def label_names(model: PipelineModel) -> list[str]:
    """Class names in label-index order."""
    return list(model.stages[0].labelsArray[1])


def vector_to_columns(df: DataFrame, column: str = "features", prefix: str = "f") -> DataFrame:
    """Expand a vector (or array) column into one double column per slot."""
    is_array = isinstance(df.schema[column].dataType, ArrayType)
    arr = F.col(column) if is_array else vector_to_array(column)
    rest = [c for c in df.columns if c != column]
    return df.select(*rest, *[arr[i].alias(f"{prefix}{i}") for i in range(N_FEATURES)])


def index_frequencies(training: DataFrame, values: list[str], column: str) -> DataFrame:
    """Per distinct value: its frequency and its fitted index."""
    spark = training.sparkSession
    labels = spark.createDataFrame(
        [(v, float(i)) for i, v in enumerate(values)], "value string, index double"
    )
    freq = training.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("frequency"))
    return freq.join(labels, "value", "inner").select(
        F.lit(column).alias("input_column"), "value", "frequency", "index"
    )
