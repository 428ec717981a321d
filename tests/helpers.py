"""Helpers for building small test inputs and comparing results."""

import json
import math
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import DataFrame

from tablework.session import to_arrow_batch, arrow_schema
from tablework.sources.dataset import SCHEMAS
from tablework.streaming.base import read_stream

START = datetime(2024, 3, 1, tzinfo=UTC)
DAY = 86_400


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after the start of the test month."""
    return START + timedelta(seconds=seconds)


def tag(name: str, value) -> str:
    return json.dumps({name: value}, separators=(",", ":"), ensure_ascii=False)


def s(text: str) -> str:
    return tag("S", text)


def n(number) -> str:
    return tag("N", str(number))


def key(pk: str, sk: str = "x") -> dict[str, str]:
    return {"PK": s(pk), "SK": s(sk)}


def in_order(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, with maps as dicts and timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [column.to_pylist(maps_as_pydicts="strict") for column in table.columns]
    return list(zip(*columns, strict=True))


def rows(result: DataFrame, *columns) -> list[tuple]:
    """Collect rows sorted by their column values, nulls first."""

    def sort_key(row: tuple) -> list:
        sortable_values = (
            repr(value) if isinstance(value, dict | list) else value for value in row
        )
        return [(value is not None, value) for value in sortable_values]

    return sorted(
        in_order(result.select(*columns) if columns else result), key=sort_key
    )


def to_multiset(result: DataFrame | pa.Table) -> Counter:
    """Count the occurrences of each row, rounding floats to nine significant digits."""

    def round_float(value):
        if isinstance(value, float):
            return "nan" if math.isnan(value) else float(f"{value:.9g}")
        return value

    return Counter(tuple(map(round_float, row)) for row in in_order(result))


def run_duckdb_query(dataset_dir: Path | str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB with the dataset's tables registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(dataset_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def write_rows(path: Path, table_name: str, records: list[tuple]) -> str:
    """Write ``records`` to a single Parquet file using the named dataset table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    batch = to_arrow_batch(records, arrow_schema(SCHEMAS[table_name]))
    parquet.write_table(pa.Table.from_batches([batch]), path)
    return str(path)


def landing_lines(files: dict[str, str], folder: str = "warehouse") -> list[tuple]:
    """Build ``landing_lines`` rows from a mapping of file paths to text."""
    return [
        (f"{folder}/{path}", line_number, line)
        for path, text in files.items()
        for line_number, line in enumerate(text.split("\n"), start=1)
    ]


def write_tree(root: Path, files: dict[str, str | bytes]) -> str:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def get_executed_plan(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()


def list_staged_folders(spark) -> set[Path]:
    return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("stage_*"))


class LandingFolder:
    """A streaming file source backed by a directory where tests write one file per batch."""

    def __init__(self, spark, folder: Path, table_name: str):
        folder.mkdir()
        self.folder, self.table = folder, table_name
        self.stream = read_stream(spark, str(folder), SCHEMAS[table_name])

    def land(self, records: list[tuple]) -> DataFrame:
        file_index = len(list(self.folder.iterdir()))
        write_rows(self.folder / f"{file_index}.parquet", self.table, records)
        return self.stream
