"""Validate and score JSON scoring requests in bulk."""

import json
import math
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.risk import HIGH_RISK, prediction_columns
from holdfast.models.churn_model import ChurnModel
from holdfast.models.serving import default_value
from holdfast.operators.reshape import with_columns_no_inline
from holdfast.schemas import FEATURES

SINGLE_ENDPOINT = "/predict"
BATCH_ENDPOINT = "/predict/batch"

_JSON_OBJECT_TYPE = "map<string, variant>"
_DECIMAL_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"


def parse_requests(requests: DataFrame) -> DataFrame:
    """Replace `payload` with `customers` (one feature map per customer) or a `rejection` reason.

    A single request contains one customer object, and a batch contains an array of them in `customers`. Each
    feature must be a finite number or a quoted plain decimal; other fields are ignored. One invalid customer
    rejects the whole request. For duplicate keys, the last value is used.

    Spark's parser rejects valid JSON with duplicate keys or very large values, so a Python fallback reparses
    only the payloads that Spark fails to parse.
    """
    # The parser stops after the first value. To detect trailing content, wrap the payload in an array that
    # ends with its digest: extra content either fails to parse or shifts the digest's position.
    digest = F.md5("payload")
    wrapped_json = F.try_parse_json(
        F.concat(F.lit("["), "payload", F.lit(',"'), digest, F.lit('"]'))
    )
    is_parsed = F.try_variant_get("_json", "$[1]", "string").eqNullSafe(digest)
    fallback_result = F.arrow_udf(_reparse_payloads, "json string, fault string")(
        F.when(~is_parsed, F.col("payload"))
    )
    json_df = with_columns_no_inline(
        with_columns_no_inline(requests, {"_json": wrapped_json}),
        {"_reread": fallback_result},
    )
    json_df = json_df.withColumn(
        "_json", F.coalesce(F.parse_json("_reread.json"), "_json")
    )

    endpoint = F.col("endpoint")
    customer_objects = F.when(
        endpoint == SINGLE_ENDPOINT,
        F.array(F.try_variant_get("_json", "$[0]", _JSON_OBJECT_TYPE)),
    ).when(
        endpoint == BATCH_ENDPOINT,
        F.try_variant_get("_json", "$[0].customers", f"array<{_JSON_OBJECT_TYPE}>"),
    )
    parsed_df = with_columns_no_inline(
        json_df, {"_customers": F.transform(customer_objects, _features)}
    )

    first_invalid_feature = F.get(
        F.flatten(F.transform("_customers", _invalid_feature_names)), 0
    )
    rejection_reason = (
        F.when(~endpoint.isin(SINGLE_ENDPOINT, BATCH_ENDPOINT), "unknown endpoint")
        .when(F.isnull("payload"), "no payload")
        .when(F.isnotnull("_reread.fault"), F.col("_reread.fault"))
        .when(
            F.isnull("_customers") | F.exists("_customers", F.isnull),
            "wrong shape for the endpoint",
        )
        .otherwise(F.concat(first_invalid_feature, F.lit(" is not a number")))
    )
    return with_columns_no_inline(parsed_df, {"rejection": rejection_reason}).select(
        *[name for name in requests.columns if name != "payload"],
        "rejection",
        F.when(F.isnull("rejection"), F.col("_customers")).alias("customers"),
    )


def score_customers(parsed_df: DataFrame, model: ChurnModel) -> DataFrame:
    """Score parsed requests, returning one row per customer with its `customer_index` and `probability`.

    A rejected or empty request produces a single row in which both are null.
    """
    request_columns = [name for name in parsed_df.columns if name != "customers"]
    customers = parsed_df.select(
        *request_columns,
        F.posexplode_outer("customers").alias("customer_index", "given"),
    )
    feature_exprs = [
        f"coalesce(given['{name}'], {default_value(name)}) AS {name}"
        for name in FEATURES
        if name in model.features
    ]
    return model.score(customers.selectExpr("*", *feature_exprs)).select(
        *request_columns,
        "customer_index",
        F.when(F.isnotnull("customer_index"), F.col("probability")).alias(
            "probability"
        ),
    )


def build_responses(scored_df: DataFrame) -> DataFrame:
    """Build one row per request with its `predictions` in input order and its total and high-risk counts.

    Each collected list is bounded by the request payload, which already fit in a single row.
    """
    request_columns = [
        name
        for name in scored_df.columns
        if name not in ("customer_index", "probability")
    ]
    indexed_prediction = F.struct(
        "customer_index", F.struct(*prediction_columns()).alias("prediction")
    )
    return scored_df.groupBy(*request_columns).agg(
        F.sort_array(
            F.collect_list(F.when(F.isnotnull("customer_index"), indexed_prediction))
        )["prediction"].alias("predictions"),
        F.count("customer_index").alias("total_customers"),
        F.count_if(F.col("probability") >= HIGH_RISK).alias("high_risk_count"),
    )


def aggregate_daily_counts(scored_df: DataFrame) -> DataFrame:
    """Count requests, rejected requests, scored customers and high-risk customers by date received."""
    return scored_df.groupBy(
        F.col("received_at").cast("date").alias("request_date")
    ).agg(
        F.count_if(F.coalesce("customer_index", F.lit(0)) == 0).alias("request_count"),
        F.count("rejection").alias("rejected_count"),
        F.count("customer_index").alias("total_customers"),
        F.count_if(F.col("probability") >= HIGH_RISK).alias("high_risk_count"),
    )


def _reparse_payloads(payloads: pa.Array) -> pa.Array:
    """Convert each payload to a one-element JSON array with only its features and customers, or a parse error."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    def to_finite_float(value) -> float | None:
        value = (
            float(value)
            if isinstance(value, str) and re.fullmatch(_DECIMAL_PATTERN, value)
            else value
        )
        return value if isinstance(value, float) and math.isfinite(value) else None

    def extract_features(customer) -> dict | None:
        if isinstance(customer, dict):
            return {
                name: to_finite_float(value)
                for name, value in customer.items()
                if name in FEATURES
            }
        return None

    def parse_payload(payload: str) -> dict:
        try:
            body = json.loads(payload, parse_int=float, parse_constant=reject_constant)
        except ValueError:
            return {"fault": "not valid JSON"}
        except RecursionError:
            return {"fault": "nested too deeply to read"}
        request = extract_features(body)
        if request is not None and isinstance(body.get("customers"), list):
            request["customers"] = [
                extract_features(customer) for customer in body["customers"]
            ]
        return {"json": json.dumps([request])}

    results = [
        {} if payload is None else parse_payload(payload)
        for payload in payloads.to_pylist()
    ]
    return pa.array(results, pa.struct({"json": pa.string(), "fault": pa.string()}))


def _features(customer: Column) -> Column:
    """Extract a customer's known features as doubles, with null for non-numeric values."""
    return F.transform_values(
        F.map_filter(customer, lambda name, _: name.isin(*FEATURES)),
        lambda _, v: _parse_number(v),
    )


def _invalid_feature_names(features: Column) -> Column:
    return F.map_keys(
        F.map_filter(
            features, lambda _, value: value.isNull() | (F.abs(value) == math.inf)
        )
    )


def _parse_number(value: Column) -> Column:
    """Cast a variant number or plain decimal string to double, returning null for anything else.

    Nulls, arrays and objects already cast to null, but the cast alone would accept `true` or `" 1e3"`.
    """
    variant_type = F.schema_of_variant(value)
    is_decimal = value.cast("string").rlike(rf"\A{_DECIMAL_PATTERN}\z")
    is_allowed = F.when(variant_type == "STRING", is_decimal).otherwise(
        variant_type != "BOOLEAN"
    )
    return F.when(is_allowed, value.try_cast("double"))
