import pyarrow.parquet as pq
import pytest

from spinledger.session import session_settings


@pytest.fixture(scope="package", autouse=True)
def several_partitions(spark):
    """Keep small tables split across partitions and Arrow batches to exercise boundary handling."""
    conf_overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    with session_settings(spark, conf_overrides):
        yield


@pytest.fixture(scope="package")
def sample_texts(sample_tables) -> dict[int, str]:
    documents = pq.read_table(
        f"{sample_tables}/documents.parquet", columns=["doc_id", "text"]
    )
    return dict(zip(*documents.to_pydict().values()))
