"""The parity check looks up features as requests do, and notices a wrong lookup."""

from __future__ import annotations

from pyspark.sql import functions as F
from basketcast.plans import features
from tests.oracle import data_dir
from tests.test_plans import plan_text


def test_requests_are_neither_shuffled_nor_sorted(spark):
    """Only pairs are, of which there are twelve times fewer."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(features.feature_parity_check(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    above_requests = text[: text.index("Generate explode")]
    assert "Exchange" not in above_requests and "Sort" not in above_requests
