from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.support import configured


@pytest.fixture
def spark(spark: SparkSession) -> Iterator[SparkSession]:
    """Use three partitions: these operators run many short jobs, and eight would add no coverage."""
    with configured(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.leafNodeDefaultParallelism": "3",
        },
    ):
        yield spark
