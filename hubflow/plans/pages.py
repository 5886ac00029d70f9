"""Callback addresses built from page URLs, as an identity provider stores them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubflow.functions.json import json_append_value, json_array_build
from hubflow.functions.text import url_normalize
from hubflow.sources.tables import table_scan

CALLBACK_SUFFIX = "/api/v1/callback/casdoor"


def url_normalize_job(spark: SparkSession, folder: str, suffix: str = CALLBACK_SUFFIX) -> DataFrame:
    """Callback address per page: quotes removed, trailing slashes trimmed, suffix appended."""
    pages = table_scan(spark, folder, "pages").select("page_id", "url")
    return pages.select("page_id", url_normalize("url", suffix).alias("callback_url"))


def json_array_build_job(spark: SparkSession, folder: str, suffix: str = CALLBACK_SUFFIX) -> DataFrame:
    """Each page's callback address as a one-element JSON array in text."""
    return url_normalize_job(spark, folder, suffix).select("page_id", json_array_build(F.col("callback_url")).alias("uris_json"))


def append_address(df: DataFrame, array_col: str, value_col: str) -> DataFrame:
    """Append the address in ``value_col`` to the JSON array text unless the text already contains it."""
    text, appended = json_append_value(array_col, F.col(value_col))
    return df.withColumns({array_col: text, "appended": appended})
