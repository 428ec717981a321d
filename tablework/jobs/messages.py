"""Filter and route queued job messages, and make the remote calls they request."""

import operator
import time
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct, try_element_at, when
from pyspark.sql.types import DataType, MapType, StructType

from tablework.functions import json_text
from tablework.functions.binding import let
from tablework.functions.encoding import from_base64, decode_utf8
from tablework.operators.calls import DEFAULT_CONCURRENCY, call_per_row
from tablework.sources.versioned import Batch, VersionedTable

CONFIGURATION = "configuration_identifier"
RETRY_DELAYS = (3, 6, 12, 24)

Pattern = Mapping[str, "Pattern | Sequence"]
"""A nested mapping of field names to lists of allowed values."""


def matches(pattern: Pattern, schema: StructType) -> Column:
    """Build a non-null predicate that checks every field in ``pattern`` has an allowed value.

    Names are case-sensitive and resolve through structs and maps. A missing field does not match.
    """

    def match_value(
        value: Column, data_type: DataType, expected: Pattern | Sequence
    ) -> Column:
        if not isinstance(expected, Mapping):
            return value.isin(list(expected))
        predicates = (match_field(value, data_type, *item) for item in expected.items())
        return reduce(operator.and_, predicates, lit(True))

    def match_field(value: Column, data_type: DataType, name: str, expected) -> Column:
        if isinstance(data_type, MapType):
            return match_value(
                try_element_at(value, lit(name)), data_type.valueType, expected
            )
        if isinstance(data_type, StructType) and name in data_type.names:
            return match_value(value[name], data_type[name].dataType, expected)
        return lit(False)

    return coalesce(match_value(struct(*schema.names), schema, pattern), lit(False))


def with_route(messages: DataFrame) -> DataFrame:
    """Add each job's ``route``, which is ``success`` or ``failure``.

    A job fails if its body is not a JSON object, has no ``return`` field, or returns "failure".
    """

    def get_route(job: Column) -> Column:
        return_value = json_text.string_at(job, "return")
        succeeded = coalesce(
            return_value != "failure", json_text.has_member(job, "return")
        )
        return when(succeeded, "success").otherwise("failure")

    job = json_text.parse(col("body"))
    return json_text.with_column_evaluated_once(messages, "route", let(job, get_route))


def distinct_members(messages: DataFrame, name: str) -> DataFrame:
    """Return the distinct string values of the top-level JSON field ``name`` in message bodies."""
    value = json_text.string_at(json_text.parse(col("body")), name)
    return (
        json_text.with_column_evaluated_once(messages, name, value)
        .select(name)
        .dropna()
        .distinct()
    )


def decode_log_tails(messages: DataFrame) -> DataFrame:
    """Decode each message's base64 log tail to text, with ``status`` ok, not_base64 or not_utf8."""
    tail_sql = "try_element_at(message_attributes, 'log_tail').stringValue AS tail"
    log_tails = messages.selectExpr("message_id", tail_sql).dropna().distinct()
    decoded = log_tails.withColumn("data", from_base64(col("tail")))
    return decoded.withColumn("log_text", decode_utf8(col("data"))).selectExpr(
        "message_id",
        """CASE WHEN data IS NULL THEN 'not_base64'
                WHEN log_text IS NULL THEN 'not_utf8'
                ELSE 'ok' END AS status""",
        "log_text",
    )


def run_system_tests(
    configurations: DataFrame,
    test_fn: Callable[[str], Mapping],
    results_path: str,
    concurrency: int = DEFAULT_CONCURRENCY,
) -> DataFrame:
    """Call ``test_fn`` once per configuration, store the results and return them with the totals.

    A configuration passes only if the test raises no exception and its response has
    ``system_test_successful`` set to true.
    """
    responses = call_per_row(
        configurations,
        test_fn,
        arguments=[CONFIGURATION],
        keep=[CONFIGURATION],
        reply_type="struct<system_test_successful: boolean>",
        concurrency=concurrency,
    )
    passed_sql = "coalesce(reply.system_test_successful, false) AS passed"
    table = VersionedTable(configurations.sparkSession, results_path)
    results = table.replace(
        responses.selectExpr(CONFIGURATION, passed_sql, "error")
    ).read()
    passed, total = results.selectExpr("count_if(passed)", "count(*)").first()
    return results.selectExpr(
        "*",
        f"{passed}L AS passed_total",
        f"{total - passed}L AS failed_total",
        f"{total}L AS total",
    )


def call_with_retries(
    configurations: DataFrame,
    call_fn: Callable[[str, int], object],
    attempts_path: str,
    retry_delays: Sequence[int] = RETRY_DELAYS,
    sleep: Callable[[int], object] = time.sleep,
    concurrency: int = DEFAULT_CONCURRENCY,
) -> DataFrame:
    """Call ``call_fn(configuration, attempt)``, retrying transient failures after each delay.

    Each attempt's results are stored before the next begins, so a resumed run does not repeat
    recorded calls. Backoff runs on the driver and blocks no executor. The ``outcome`` is
    ``succeeded``, ``failed`` after a permanent error, or ``exhausted`` when no retries remain.
    """
    attempt_log = VersionedTable(configurations.sparkSession, attempts_path)
    pending = configurations
    for attempt, delay in enumerate([0, *retry_delays], start=1):
        batch_id = Batch("attempts", attempt)
        if not attempt_log.has_applied(batch_id):
            if delay:
                sleep(delay)
            results = call_per_row(
                pending.selectExpr(
                    CONFIGURATION, f"{attempt} AS attempt", f"{delay} AS waited"
                ),
                call_fn,
                arguments=[CONFIGURATION, "attempt"],
                keep=[CONFIGURATION, "attempt", "waited"],
                concurrency=concurrency,
            )
            attempt_log.append(results, batch_id)
        pending = attempt_log.read().filter(f"attempt = {attempt} AND transient")
        if pending.isEmpty():
            break
    outcome_sql = """CASE WHEN bool_or(error IS NULL) THEN 'succeeded'
                      WHEN bool_and(transient) THEN 'exhausted'
                      ELSE 'failed' END AS outcome"""
    agg_exprs = (
        "max(attempt) AS attempts",
        outcome_sql,
        "int(sum(waited)) AS waited_seconds",
    )
    return attempt_log.read().groupBy(CONFIGURATION).agg(*map(expr, agg_exprs))
