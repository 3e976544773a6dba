"""Parse the user service's JSON response bodies into typed records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, posexplode_outer, when
from pyspark.sql.types import ArrayType, StructType

from riskframe.functions.json_text import (
    is_object,
    parse_json_document,
    cast_json_value,
)
from riskframe.schemas import POST_JSON, USER_JSON

USERS = "/users"
POSTS = "/posts"
ONE_USER = "/users/{id}"


def filter_successful_responses(responses_df: DataFrame, endpoint: str) -> DataFrame:
    """Return the responses from ``endpoint`` with HTTP status 200."""
    return responses_df.filter(
        (col("endpoint") == endpoint) & (col("http_status") == 200)
    )


def parse_pages(pages_df: DataFrame, schema: str) -> DataFrame:
    """Parse response bodies as JSON arrays, returning records and parse failures in a single pass.

    Each object in an array produces a row with its ``pos`` and typed ``record``. Any other non-empty body
    produces a single row with the raw text in ``unreadable_body``; no partial records are recovered from it.
    """
    record_schema = StructType.fromDDL(schema)
    body = col("body")
    return (
        pages_df.filter(body != "")
        .withColumn("elements", parse_json_document(body, ArrayType(record_schema)))
        .withColumn("unreadable_body", when(isnull("elements"), body))
        .select("response_id", "unreadable_body", posexplode_outer("elements"))
        .filter(is_object(col("col")) | isnotnull("unreadable_body"))
        .select(
            "response_id",
            "pos",
            cast_json_value(col("col"), record_schema).alias("record"),
            "unreadable_body",
        )
    )


def parse_user_pages(responses_df: DataFrame) -> DataFrame:
    """Apply ``parse_pages`` to successful ``/users`` responses."""
    return parse_pages(filter_successful_responses(responses_df, USERS), USER_JSON)


def parse_post_pages(responses_df: DataFrame) -> DataFrame:
    """Apply ``parse_pages`` to successful ``/posts`` responses."""
    return parse_pages(filter_successful_responses(responses_df, POSTS), POST_JSON)


def get_unparseable_bodies(parsed_df: DataFrame) -> DataFrame:
    """Return the response bodies that could not be parsed, with the reason."""
    return parsed_df.dropna(subset=["unreadable_body"]).select(
        "response_id",
        col("unreadable_body").alias("body"),
        lit("not a JSON array").alias("reason"),
    )


def extract_user_records(parsed_df: DataFrame) -> DataFrame:
    """Flatten the user records in parsed pages. ``response_id`` and ``pos`` record their original order."""
    return parsed_df.dropna(subset=["pos"]).select(
        "response_id",
        "pos",
        *[
            col("record")[name].alias(name)
            for name in ("id", "name", "username", "email", "devices")
        ],
        col("record.company.name").alias("company_name"),
        col("record.address.country").alias("home_country"),
        col("record.behavioralRisk").alias("behavioral_risk"),
    )


def extract_post_records(parsed_df: DataFrame) -> DataFrame:
    """Extract the author's ``user_id`` from each post in parsed pages."""
    return parsed_df.dropna(subset=["pos"]).select(
        col("record.userId").alias("user_id")
    )


def read_users(responses_df: DataFrame) -> DataFrame:
    """Return all listed users, including duplicates. Unparseable bodies are skipped."""
    return extract_user_records(parse_user_pages(responses_df))


def read_posts(responses_df: DataFrame) -> DataFrame:
    """Return one row per listed post, including duplicates. Unparseable bodies are skipped."""
    return extract_post_records(parse_post_pages(responses_df))


def read_user_details(responses_df: DataFrame) -> DataFrame:
    """Return the name, email and company from each single-user response, and whether its body is one JSON object."""
    user_schema = StructType.fromDDL(USER_JSON)
    parsed_df = filter_successful_responses(responses_df, ONE_USER).withColumn(
        "user", parse_json_document(col("body"), user_schema)
    )
    return parsed_df.withColumn(
        "user", cast_json_value(col("user"), user_schema)
    ).select(
        "response_id",
        col("user").isNotNull().alias("well_formed"),
        "user.name",
        "user.email",
        col("user.company.name").alias("company_name"),
    )
