"""Shared building steps of the jobs over one shop folder.

``ShopPlan`` wires the operators into the lazily built DataFrames the jobs share:
current orders, known purchases, the active panel, its features and the encoders.
Nothing runs until a job asks for a result; steps that are read several times
(the pair month sets before fitting encoders) are written to the workspace once so
that later passes read the written table instead of recomputing the order join.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.operators import encoding, features, orders, panel
from basketcast.session import freed_shuffles, materialize
from basketcast.sources.tables import Shop


class ShopPlan:
    def __init__(self, spark: SparkSession, base_dir: str, include_current: bool = True):
        """``include_current`` chooses the rolling mean of the feature table: with the
        labelled month (as the served model was trained) or the three months before."""
        self.spark = spark
        self.shop = Shop(spark, base_dir)
        self.include_current = include_current

    @cached_property
    def purchase_months(self) -> DataFrame:
        return orders.purchase_months(self.shop.order_headers, self.shop.order_details)

    @cached_property
    def known_purchases(self) -> DataFrame:
        return orders.of_known(self.purchase_months, self.shop.customers, self.shop.products)

    @cached_property
    def pair_months(self) -> DataFrame:
        """Bought pairs with their month sets, written once to the workspace."""
        shop = self.shop
        pairs = panel.bought_months(orders.dated_orders(shop.order_headers), shop.order_details)
        with freed_shuffles(self.spark):
            return materialize(orders.of_known(pairs, shop.customers, shop.products), self.spark, "pair_months", "zstd")

    @cached_property
    def active_panel(self) -> DataFrame:
        return panel.expand_months(self.pair_months)

    @cached_property
    def history_features(self) -> DataFrame:
        """Active panel with prev_month_purchase and the (current-month) rolling mean."""
        return features.history_features(self.active_panel, include_current=True)

    @cached_property
    def _fitted(self) -> tuple[encoding.Encoders, DataFrame]:
        return encoding.fit_encoders(self.pair_months)

    @property
    def encoders(self) -> encoding.Encoders:
        """The three dictionaries fitted on the active pairs."""
        return self._fitted[0]

    @property
    def coded_pairs(self) -> DataFrame:
        """Bought pairs in key order with their month sets and id codes, written once to
        the workspace."""
        return self._fitted[1]

    @cached_property
    def feature_table(self) -> DataFrame:
        """The feature table, worked out from the coded pairs wherever it is read.  That is
        plain arithmetic on each pair, while a written table would be twelve times as long."""
        return features.coded_feature_table(self.coded_pairs, include_current=self.include_current)

    def stand_in_scores(self) -> DataFrame:
        """(label, score, prediction) per feature-table row from the model-free rule:
        score = rolling_3month, prediction = bought recently but not last month."""
        from basketcast.functions.columns import rule_prediction

        f = self.history_features
        return f.select(
            F.col("has_purchased").alias("label"),
            F.col("rolling_3month").alias("score"),
            rule_prediction(F.col("rolling_3month"), F.col("prev_month_purchase")).alias("prediction"),
        )
