import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import SparkSession

from meterflow.model import READING_FIELDS
from meterflow.session import prepare


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("meterflow-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="meterflow-test-"))
    prepare(session)
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_dir):
    return f"{data_dir}/sf0.001"


DELIVERY_DDL = (
    "meter_id string, customer_id string, recording_time timestamp, usage_gallons double, "
    "record_id string, ingestion_hour string, source_file string"
)


def delivery(meter, customer, time, gallons, record, ingestion_hour=None, source="f.json"):
    """One delivery; the ingestion hour defaults to the recording hour."""
    t = datetime.fromisoformat(time) if isinstance(time, str) else time
    hour = ingestion_hour or (t.strftime("%Y-%m-%d-%H") if t else None)
    return (meter, customer, t, gallons, record, hour, source)


def deliveries(spark, rows):
    return spark.createDataFrame(rows, DELIVERY_DDL)


def usage_rows(df, column):
    return sorted((r.customer_id, r.recording_hour, r[column]) for r in df.collect())


__all__ = ["READING_FIELDS", "deliveries", "delivery", "usage_rows"]
