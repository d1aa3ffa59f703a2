"""Builders for small test tables and documents. All test data is synthetic."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starplay.schemas import Table

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

GAME_DATE = date(2016, 1, 10)
MADE_TWO = "Ash Jump shot: Made"
MADE_THREE = "Ash 3pt Shot: Made"
MISSED_TWO = "Ash Jump shot: Missed"
FREE_THROW = "Ash Free Throw 1 of 1"


def day(offset: int) -> date:
    return GAME_DATE + timedelta(days=offset)


def _to_arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in table.columns.items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_table_df(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the table's schema, filling missing columns with null."""
    return spark.createDataFrame(_to_arrow_table(table, rows), table.ddl)


def make_df(spark: SparkSession, rows: Iterable[tuple], **columns: str) -> DataFrame:
    """Create a DataFrame from tuples with the given column names and types."""
    return make_table_df(
        spark, Table("rows", columns), (dict(zip(columns, row)) for row in rows)
    )


def write_table(data_dir: Path, table: Table, rows: Iterable[dict]) -> Path:
    """Write the rows to a new Parquet file in the table's directory and return the file's path."""
    table_dir = Path(data_dir) / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"{uuid.uuid4().hex}.parquet"
    pq.write_table(_to_arrow_table(table, rows), path)
    return path


def play(description: str | None = MADE_TWO, **columns: object) -> dict:
    defaults = {
        "game_code": "G1",
        "game_date": GAME_DATE,
        "player_id": "p1",
        "team_id": "t1",
    }
    return defaults | {"description": description, "locx": 0, "locy": 100} | columns


def with_primary_keys(plays: Iterable[dict]) -> list[dict]:
    return [row | {"pk_id": key} for key, row in enumerate(plays)]


def fetch(
    doc_id: int, body: object, hour: int | None = None, **columns: object
) -> dict:
    """Build a row for any document table. Fetch time increases with ID unless ``hour`` is set."""
    return {
        "doc_id": doc_id,
        "league": "north",
        "season": 2019,
        "game_id": "001",
        "fetched_at": datetime(2020, 1, 1)
        + timedelta(hours=doc_id if hour is None else hour),
        "body": json.dumps(body) if isinstance(body, dict) else body,
    } | columns


def game_body(*periods: list | None, code: str | None = "G1") -> dict:
    period_entries = [
        {"p": period_no, "pla": plays} for period_no, plays in enumerate(periods, 1)
    ]
    return {"g": {"gcode": code, "pd": period_entries}}


def schedule_body(*months: list | None) -> dict:
    return {"lscd": [{"mscd": {"mon": "Some month", "g": games}} for games in months]}


def roster_body(*entries: dict) -> dict:
    return {"league": {"standard": list(entries), "summer": list(entries[:1])}}


def csv_object(key: str, body: str, hour: int = 0) -> dict:
    return {"object_key": key, "written_at": datetime(2019, 1, 1, hour), "body": body}
