"""Shared Spark session and helper fixtures for the test suite."""

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stintwise.jobs.prepare import analysis_table
from stintwise.jobs.prescribe import train_recommender
from stintwise.models.estimators import ForestSpec
from stintwise.operators.sizing import GROUP_LIMIT_SETTING
from stintwise.session import build_session
from stintwise.sources.scratch import materialize
from tests.helpers import get_data_dir

# Each example runs a Spark job over a whole list of values, so a few examples give enough coverage.
settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder in TEST_DATA_DIR that queries are checked on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Use a time zone with daylight saving time to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folder(request):
    return get_data_dir(request.config.getoption("--tables"))


@pytest.fixture(scope="session")
def analysis(spark, folder):
    return materialize(analysis_table(spark, folder))


@pytest.fixture(scope="session")
def recommender(analysis):
    return train_recommender(analysis, ForestSpec(trees=10))


@pytest.fixture(scope="session")
def table(spark):
    """Build a DataFrame from a DDL schema and rows given as tuples, dicts or, for a single column, scalars."""

    def create_df(schema, rows):
        struct_type = StructType.fromDDL(schema)
        records = [
            (
                row
                if isinstance(row, dict)
                else dict(
                    zip(struct_type.names, row if isinstance(row, tuple) else [row])
                )
            )
            for row in rows
        ]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
        )

    return create_df


@pytest.fixture(scope="session")
def evaluate(table):
    """Apply a column function to a list of values and return the results in input order."""

    def apply(function, values, data_type="string"):
        return [
            result
            for (result,) in table(f"value {data_type}", values)
            .select(function("value"))
            .collect()
        ]

    return apply


@pytest.fixture
def configure(spark):
    """Override Spark session configs for the duration of one test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture(params=["small groups", "hot groups"])
def both_plans(request, configure):
    """Run a test twice: with the defaults, and with a group limit that forces groups of three or more rows to split."""
    if request.param == "hot groups":
        configure(GROUP_LIMIT_SETTING, 2)
        configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(scope="session")
def csv_sources(tmp_path_factory):
    """Write a synthetic season as CSV files with the original source headers and a subset of telemetry columns."""
    lines_by_table = {
        "constructors": ["constructorId,constructorRef", "1,Corvessa", "2,relede"],
        "circuits": [
            "circuitId,name,location,country",
            '1,Monzaren Ring,"Monzaren,\nEast",Eskarland',
        ],
        "status": ["statusId,status", "1,Finished"],
        "drivers": [
            "driverId,code,forename,surname",
            "1,vel, Ana,Vél",
            "2,KAR,Bo,Kar",
            "3,TOR,Cy,Tor",
        ],
        "races": [
            "raceId,year,circuitId,name,date",
            "1,2021,1,Eskar Grand Prix,2021-05-02",
            "2,2024,99,Quorrin Trophy,2024-06-02",
            "3,2017,1,Eskar Grand Prix,2017-05-07",
        ],
        "results": [
            "resultId,raceId,driverId,constructorId,grid,position,points,statusId",
            "1,1,1,1,2,1,25,1",
            "2,1,2,1,7,\\N,0,1",
            "3,1,3,2,1,2,18,1",
            "4,2,1,1,3,4,12,1",
            "5,2,2,1,4,5,10,1",
            "6,3,1,1,1,1,25,1",
        ],
        "pit_stops": [
            "raceId,driverId,stop,lap,time,duration",
            "1,1,2,35,15:01:00,22.000",
            "1,1,1,15,14:31:00,20.000",
            "1,2,1,20,14:40:00,30.000",
            "1,3,1,21,14:41:00,24.000",
            "2,1,\\N,9,14:10:00,25.000",
            "3,1,1,9,14:10:00,25.000",
        ],
        "telemetry": [
            "Season,Race Name,Driver,Stint,Tyre Compound,Stint Length,Humidity_%",
            "2021,ESKAR GP,Ana Vél,1,SOFT,15,70.4",
            "2021,ESKAR GP,Ana Vél,2,c3,20,70.4",
            "2021,ESKAR GP,Ana Vél,3,H,25,70.4",
            "2021,ESKAR GP,Bo  Kar,1,H,20,70.4",
        ],
    }
    source_dir = tmp_path_factory.mktemp("sources")
    for name, lines in lines_by_table.items():
        (source_dir / f"{name}.csv").write_text(
            "\n".join(lines) + "\n", encoding="utf-8"
        )
    return str(source_dir)
