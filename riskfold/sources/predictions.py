"""Optional predictions folder: a missing folder is an empty table, not an error."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.sources.schemas import PREDICTIONS

REVIEW_COLUMNS = ("SK_ID_CURR", "Actual_TARGET", "Predicted_TARGET", "Default_Probability")


def load_predictions(spark: SparkSession, path: str, fmt: str = "parquet") -> tuple[DataFrame, bool]:
    """``(rows, available)``.  Only a path that does not exist gives ``available = False``.

    Any other failure (unreadable or malformed files) propagates: an empty
    review table must mean "no predictions yet", never "the files are broken".
    """
    try:
        df = spark.read.schema(PREDICTIONS).format(fmt).load(path)
        df.schema  # resolving the relation lists the path
        available = True
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        df = spark.createDataFrame([], PREDICTIONS)
        available = False
    return df.select(*REVIEW_COLUMNS, F.lit(available).alias("available")), available
