"""Parse the message log `requests(seq, origin, message_type, payload, sent_at)` into typed writes and reads.

A message may be delivered more than once. Rows with the same `seq` are identical, and are deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit, when

from hopgraph.functions.parsing import split_pair_fields

# Request and response message types.
STORE = "STORE"
RETRIEVE = "RETRIEVE"
GET_NEIGHBOURS = "GET_NEIGHBOURS"
STORE_SUCCESS = "STORE_SUCCESS"
STORE_FAILURE = "STORE_FAILURE"
RETRIEVE_SUCCESS = "RETRIEVE_SUCCESS"
RETRIEVE_FAILURE = "RETRIEVE_FAILURE"

REQUEST_TYPES = (STORE, RETRIEVE, GET_NEIGHBOURS)


def filter_by_type(requests: DataFrame, message_type: str) -> DataFrame:
    return requests.filter(col("message_type") == message_type)


def parse_pairs(df: DataFrame, column: str = "payload") -> DataFrame:
    """Add `entry_key`, `entry_value` and `valid` from the `key->value` text in `column`.

    Key and value are the first two fields, untrimmed and possibly empty, so `a->b->c` stores `b`. Text with
    nothing after its first field is invalid, and yields nulls.
    """
    fields = col("_fields")
    parsed_columns = {
        "entry_key": get(fields, 0),
        "entry_value": get(fields, 1),
        "valid": fields.isNotNull(),
    }
    return (
        df.withColumn("_fields", split_pair_fields(col(column)))
        .withColumns(parsed_columns)
        .drop("_fields")
    )


def writes(requests: DataFrame, *extra_columns: str) -> DataFrame:
    """Return `(seq, origin, entry_key, entry_value, *extra_columns)` for STORE requests with an origin and a valid payload."""
    store_requests = (
        filter_by_type(requests, STORE)
        .filter("origin IS NOT NULL")
        .select("seq", "origin", "payload", *extra_columns)
        .distinct()
    )
    return (
        parse_pairs(store_requests)
        .filter("valid")
        .select("seq", "origin", "entry_key", "entry_value", *extra_columns)
    )


def reads(requests: DataFrame, *extra_columns: str) -> DataFrame:
    """Return `(seq, origin, entry_key, *extra_columns)` for RETRIEVE requests with an origin and a payload."""
    retrieve_requests = filter_by_type(requests, RETRIEVE).filter(
        "origin IS NOT NULL AND payload IS NOT NULL"
    )
    return retrieve_requests.select(
        "seq", "origin", col("payload").alias("entry_key"), *extra_columns
    ).distinct()


def get_neighbour_requests(requests: DataFrame) -> DataFrame:
    """Return `(seq, node_id)` for GET_NEIGHBOURS requests with an origin."""
    neighbour_requests = filter_by_type(requests, GET_NEIGHBOURS).filter(
        "origin IS NOT NULL"
    )
    return neighbour_requests.selectExpr("seq", "origin AS node_id").distinct()


def get_malformed_requests(
    requests: DataFrame, *message_types: str, unknown_types: bool = False
) -> DataFrame:
    """Return the malformed requests of `message_types` with a `reason`, plus those of unknown type if `unknown_types` is set."""
    message_type = col("message_type")
    payload = col("payload")
    is_unknown = message_type.isNull() | ~message_type.isin(*REQUEST_TYPES)
    reason = (
        when(is_unknown, "unknown message type")
        .when(col("origin").isNull(), "no origin")
        .when((message_type != GET_NEIGHBOURS) & payload.isNull(), "no payload")
        .when(
            (message_type == STORE) & split_pair_fields(payload).isNull(),
            "payload is not key->value",
        )
    )
    is_selected_type = message_type.isin(*message_types) | (
        is_unknown & lit(unknown_types)
    )
    return (
        requests.filter(is_selected_type)
        .withColumn("reason", reason)
        .filter("reason IS NOT NULL")
        .distinct()
    )
