import os
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

from weekmart.sources.tables import CONTEXT, SALES, SOURCE_COLUMNS, STORES, RawSources


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               # The tests' tables are so small that compiling plans takes longer than running them.
               .config("spark.sql.codegen.wholeStage", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    # Keep a configured checkpoint folder; give the session its own only where none is set.
    SparkContext._ensure_initialized()
    if not SparkConf().get("spark.checkpoint.dir", None):
        builder = builder.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="weekmart-test-"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture
def landed(spark):
    """Builds landed tables of made-up rows.

    A row is its source values, its file and the day of January 2021 on which it
    landed; context rows name their values, all others are missing.
    """
    def table(name, rows):
        columns = [*SOURCE_COLUMNS[name], "source_file"]
        schema = ", ".join(f"{c} string" for c in columns) + ", landed_at timestamp"
        return spark.createDataFrame([(*r[:-1], datetime(2021, 1, r[-1], tzinfo=timezone.utc)) for r in rows], schema)

    def build(stores=(), sales=(), context=()):
        wide = [(*[values.get(c) for c in SOURCE_COLUMNS[CONTEXT]], file, day) for values, file, day in context]
        return RawSources(stores=table(STORES, stores), sales=table(SALES, sales), context=table(CONTEXT, wide))

    return build


@pytest.fixture
def sample(landed):
    """Made-up deliveries with one of each defect: see the comments."""
    return landed(
        stores=[("1", "A", "100", "s1", 1),
                ("2", "B", "x", "s1", 1),                            # size fails its cast
                ("2", "B", "200", "s2", 5)],
        sales=[("1", "1", "2020-01-03", "10", "FALSE", "2020q1", 2),
               ("1", "2", "2020-01-03", "-20", "TRUE", "2020q1", 2),  # holiday flag unlike department 1
               ("1", "2", "2020-01-03", "-20", "TRUE", "2020q1", 2),  # exact repeat
               ("2", "1", "2020-01-03", "0", "FALSE", "2020q1", 2),
               ("2", "1", "2020-02-30", "5", "FALSE", "2020q1", 2),   # no such day
               ("3", "1", None, "NA", "", "2020q1", 2),               # no date
               ("1", "1", "2020-01-03", "12", "FALSE", "2020q2", 4),  # restated
               ("2", "1", "2020-01-10", "7", "TRUE", "2020q2", 4),    # conflict:
               ("2", "1", "2020-01-10", "8", "TRUE", "2020q2", 4),    # two values for one key
               ("3", "1", "2020-01-10", "1", "TRUE", "2020q2", 4)],   # store on no list, week arrived late
        context=[({"Store": "1", "Date": "2020-01-03", "Fuel_Price": "2.5", "IsHoliday": "FALSE"}, "c1", 2),
                 ({"Store": "2", "Date": "2020-01-10", "CPI": "200", "IsHoliday": "TRUE"}, "c1", 2)])
