"""Run user-supplied SQL and persist its result and status for retrieval by execution ID."""

import json
import time
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from functools import partial
from itertools import batched, chain

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tablework.session import clone_session, run_concurrently, generate_unique_name
from tablework.sources.metering import VECTORED_READS, metered
from tablework.sources.partitioned import quote_identifier
from tablework.sources.storage import StoragePath

SUCCEEDED = "SUCCEEDED"
FAILED = "FAILED"

_STATUS_FILE = "status.json"
_MAX_CONCURRENT_QUERIES = 8
_COST_SCHEMA = """query_name string, execution_id string, state string, reason string, result_rows bigint,
    bytes_scanned bigint, milliseconds bigint"""


@dataclass(frozen=True)
class ExecutionStatus:
    """The outcome and metrics of a query execution.

    ``bytes_scanned`` counts the bytes its tasks read from storage, including reads before a
    failure. Pruned partitions, columns and row groups are excluded.
    """

    execution_id: str
    query: str
    database: str
    state: str
    milliseconds: int
    bytes_scanned: int | None = None
    columns: list[str] | None = None
    reason: str | None = None
    query_name: str | None = None
    result_rows: int | None = None


class ResultStore:
    """A file-based store with a status record per execution and a result per successful one."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def run(
        self,
        query: str,
        database: str,
        parameters: Mapping | None = None,
        name: str | None = None,
    ) -> str:
        """Run ``query`` against ``database`` and return its new execution ID, even if it fails."""
        execution_id = generate_unique_name("execution")

        def execute_query() -> dict:
            try:
                result_df = self._plan(query, database, parameters)
                self._store(result_df, execution_id)
            except (PySparkException, Py4JJavaError) as error:
                return {"state": FAILED, "reason": str(error).strip()}
            return {"state": SUCCEEDED, "columns": result_df.columns}

        start_time = time.monotonic()
        outcome, metrics = metered(self.spark, execute_query)
        elapsed_ms = int((time.monotonic() - start_time) * 1000)
        outcome |= {
            "milliseconds": elapsed_ms,
            "bytes_scanned": metrics.bytes_read,
            "query_name": name,
        }
        if outcome["state"] == SUCCEEDED:
            outcome["result_rows"] = self._stored(execution_id).count()
        status = ExecutionStatus(execution_id, query, database, **outcome)
        self._status_file(execution_id).create_with_text(json.dumps(asdict(status)))
        return execution_id

    def run_all(self, queries: Mapping[str, str], database: str) -> list[str]:
        """Run named queries in concurrent batches and return their IDs. Failures are isolated."""
        tasks = (
            partial(self.run, query, database, name=name)
            for name, query in queries.items()
        )
        id_batches = (
            run_concurrently(self.spark, *batch)
            for batch in batched(tasks, _MAX_CONCURRENT_QUERIES)
        )
        return list(chain.from_iterable(id_batches))

    def costs(self) -> DataFrame:
        """Return the state and cost metrics of every execution, reading only the status records."""
        reader = self.spark.read.schema(_COST_SCHEMA)
        has_records = StoragePath(
            self.spark, f"{self.location}/*/{_STATUS_FILE}"
        ).has_matches()
        status_df = reader.json(
            [f"{self.location}/*/{_STATUS_FILE}"] if has_records else []
        )
        return status_df.withColumnRenamed("milliseconds", "millis")

    def status(self, execution_id: str) -> ExecutionStatus:
        """Load the stored status of an execution."""
        status_file = self._status_file(execution_id)
        if not status_file.exists():
            raise LookupError(f"no execution {execution_id} in {self.location}")
        return ExecutionStatus(**json.loads(status_file.read_text()))

    def result(self, execution_id: str) -> DataFrame:
        """Load the typed result of a successful execution without rerunning the query."""
        status = self.status(execution_id)
        if status.state != SUCCEEDED:
            raise LookupError(
                f"execution {execution_id} has no result: {status.reason}"
            )
        return self._stored(execution_id).toDF(*status.columns)

    def _plan(self, query: str, database: str, parameters: Mapping | None) -> DataFrame:
        # The current database is session state, so clone the session for each execution.
        session = clone_session(self.spark, {VECTORED_READS: "false"})
        session.catalog.setCurrentDatabase(quote_identifier(database))
        return session.sql(query, args=dict(parameters or {}))

    def _store(self, result_df: DataFrame, execution_id: str) -> None:
        columns = result_df.columns
        if len({name.lower() for name in columns}) < len(columns):
            # SQL results may have duplicate column names, but Parquet does not allow them.
            columns = [
                f"{name}_{position}" for position, name in enumerate(columns, start=1)
            ]
        result_df.toDF(*columns).write.parquet(self._result_folder(execution_id))

    def _stored(self, execution_id: str) -> DataFrame:
        return self.spark.read.parquet(self._result_folder(execution_id))

    def _status_file(self, execution_id: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.location}/{execution_id}/{_STATUS_FILE}")

    def _result_folder(self, execution_id: str) -> str:
        return f"{self.location}/{execution_id}/result"
