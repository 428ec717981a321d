"""Aggregate transaction totals per client and store them in summary items."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, create_map, isnotnull, lit, substr, when

from tablework.functions import tagged
from tablework.jobs.items.model import attribute
from tablework.operators.placement import filter_by_keys
from tablework.session import materialize
from tablework.sources.keyed import KeyedTable

CLIENT_PREFIX = "CLIENT#"
TRANSACTION_PREFIX = "TX#"
SUMMARY = "SUMMARY"
METRICS = ("total_sum", "transactions", "skipped")

_MONEY_TYPE = "decimal(38,2)"


def client_contributions(items: DataFrame, attrs_col: str = "attrs") -> DataFrame:
    """Return each item's contribution to its client's metrics; zero if ``attrs_col`` is null.

    Totals are rounded half up to cents. Transactions without a numeric total count as ``skipped``.
    """
    is_transaction = col("sk").startswith(TRANSACTION_PREFIX) & isnotnull(attrs_col)
    total = when(is_transaction, tagged.decimal(attribute("total", attrs_col)))
    item_totals = _filter_client_items(items).select(
        _client_id(),
        is_transaction.cast("int").alias("transactions"),
        total.alias("total"),
    )
    return item_totals.selectExpr(
        "client_id",
        "coalesce(total, 0) AS total_sum",
        "transactions",
        "IF(total IS NULL, transactions, 0) AS skipped",
    )


def sum_contributions(contributions: DataFrame) -> DataFrame:
    """Sum ``contributions`` into one row of metrics per client."""
    return contributions.groupBy("client_id").agg(
        F.sum("total_sum").cast(_MONEY_TYPE).alias("total_sum"),
        F.sum("transactions").alias("transactions"),
        F.sum("skipped").alias("skipped"),
    )


def client_totals(items: DataFrame, clients: DataFrame | None = None) -> DataFrame:
    """Return metrics per ``client_id`` in ``clients`` (default: all); unknown clients get 0."""
    if clients is None:
        return sum_contributions(client_contributions(items))
    clients = clients.select("client_id").distinct()
    client_items = filter_by_keys(items, clients.select(_client_key()), ["pk"])
    return clients.join(
        sum_contributions(client_contributions(client_items)), "client_id", "left"
    ).fillna(0)


def store_client_totals(
    table: KeyedTable, clients: DataFrame | None = None
) -> DataFrame:
    """Upsert the clients' summary items and return their metrics with the sums as stored."""
    totals = materialize(client_totals(table.read(), clients))
    attrs = create_map(
        lit("clientId"),
        tagged.encode_string(col("client_id")),
        lit("totalSum"),
        tagged.encode_number(col("total_sum")),
    )
    key_columns = {"pk": _client_key(), "sk": lit(SUMMARY)}
    table.merge(totals.withColumns({**key_columns, "attrs": attrs}))

    written_keys = None if clients is None else totals.withColumns(key_columns)
    summaries = _filter_client_items(table.read(for_keys=written_keys)).filter(
        col("sk") == SUMMARY
    )
    stored_sum = (
        tagged.text(attribute("totalSum"), "N").try_cast(_MONEY_TYPE).alias("total_sum")
    )
    return summaries.select(_client_id(), stored_sum).join(
        totals.drop("total_sum"), "client_id"
    )


def _filter_client_items(items: DataFrame) -> DataFrame:
    return items.filter(col("pk").startswith(CLIENT_PREFIX))


def _client_id() -> Column:
    return substr("pk", lit(len(CLIENT_PREFIX) + 1)).alias("client_id")


def _client_key() -> Column:
    return concat(lit(CLIENT_PREFIX), "client_id").alias("pk")
