"""Schemas and readers for a dataset: a folder with one Parquet file or folder per table."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "region": "r_regionkey int, r_name string",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "customer": """
        c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string""",
    "part": """
        p_partkey bigint, p_name string, p_brand string, p_type string, p_size int,
        p_retailprice double""",
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string""",
    "lineitem": """
        l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double,
        l_extendedprice double, l_discount double, l_tax double, l_returnflag string,
        l_linestatus string, l_shipdate timestamp_ntz""",
    "events": """
        event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double,
        props string""",
    "page_views": "url string, view_time string, client_id string, arrived_at timestamp",
    "landing_lines": "file_path string, line_no bigint, line string",
    "keyed_items": "pk string, sk string, attrs map<string,string>",
    "item_requests": """
        request_id bigint, requested_at timestamp, op string, item_key map<string,string>,
        attrs map<string,string>""",
    "change_records": """
        event_id string, event_name string, shard_id string, parent_shard_id string,
        sequence_number string, created_at timestamp, item_key map<string,string>,
        old_image map<string,string>, new_image map<string,string>, size_bytes bigint""",
    "notifications": "delivery_id bigint, received_at timestamp, payload string",
    "queue_messages": """
        message_id string, sent_at timestamp, body string,
        message_attributes map<string,struct<stringValue:string,dataType:string>>""",
    "lease_requests": """
        request_id bigint, resource_name string, requested_at timestamp, op string, tx_id string,
        timeout_s int""",
    "timing_samples": """
        sample_id bigint, recorded_at timestamp, experiment string, memory_size string,
        test_method string, item_size string, time_in_millis bigint""",
    "stored_objects": """
        bucket_name string, object_key string, size_bytes bigint, content_type string,
        body binary""",
    "link_ledger": """
        article_path string, rel_img_path string, original_alt_text string, new_alt_text string,
        abs_img_path string, original_link_md string, new_link_md string, status string""",
    "api_pages": "page_id bigint, feed string, fetched_at timestamp, body string",
}


def table_path(dataset: str, name: str) -> str:
    """Return the path of table ``name`` in the dataset folder."""
    return f"{str(dataset).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, dataset: str, name: str) -> DataFrame:
    """Read table ``name`` with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(dataset, name))
