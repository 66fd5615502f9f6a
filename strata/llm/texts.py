"""Hand whole texts to Python in small batches."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

#: Rows per Arrow batch. Spark's default of 10,000 suits numbers; of documents,
#: it would keep tens of megabytes several times over in every task.
TEXTS_PER_BATCH = 500
_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def hand_over_few(spark: SparkSession) -> None:
    """Lower the session's batch size to ``TEXTS_PER_BATCH``, unless it is lower already."""
    if not 0 < int(spark.conf.get(_SETTING)) <= TEXTS_PER_BATCH:
        spark.conf.set(_SETTING, str(TEXTS_PER_BATCH))


def text_udf(returns: str):
    """``pandas_udf`` for functions of whole texts."""
    hand_over_few(SparkSession.active())
    return F.pandas_udf(returns)
