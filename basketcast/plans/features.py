"""Feature, encoder, history-lookup and request jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.operators import encoding, features, history, panel, requests
from basketcast.operators.panel import PAIR
from basketcast.plans.common import ShopPlan
from basketcast.plans.panel import PANEL_PREFIX
from basketcast.session import new_folder
from basketcast.sources import files

_W = "PARTITION BY customer_id, product_id ORDER BY order_month"
FEATURES_CTE = (
    "feat AS (SELECT customer_id, product_id, order_month, has_purchased, "
    f"CAST(COALESCE(LAG(has_purchased) OVER ({_W}), 0) AS DOUBLE) AS prev_month_purchase, "
    f"AVG(has_purchased) OVER ({_W} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_3month, "
    f"COALESCE(AVG(has_purchased) OVER ({_W} ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), 0) AS rolling_lagged, "
    "sin(2 * pi() * order_month / 12) AS month_sin, cos(2 * pi() * order_month / 12) AS month_cos FROM active)"
)
ENCODERS_CTE = (
    "cust_enc AS (SELECT customer_id AS value, CAST(row_number() OVER (ORDER BY customer_id) - 1 AS BIGINT) AS code "
    "FROM (SELECT DISTINCT customer_id FROM active)), "
    "prod_enc AS (SELECT product_id AS value, CAST(row_number() OVER (ORDER BY product_id) - 1 AS BIGINT) AS code "
    "FROM (SELECT DISTINCT product_id FROM active)), "
    "pair_enc AS (SELECT k AS value, CAST(row_number() OVER (ORDER BY k) - 1 AS BIGINT) AS code "
    "FROM (SELECT DISTINCT customer_id || '_' || CAST(product_id AS VARCHAR) AS k FROM active))"
)
FEATURE_TABLE_CTE = (
    "ft AS (SELECT f.customer_id, f.product_id, f.order_month, f.has_purchased, c.code AS customer_code, "
    "p.code AS product_code, f.month_sin, f.month_cos, k.code AS pair_code, f.prev_month_purchase, f.rolling_3month "
    "FROM feat f JOIN cust_enc c ON c.value = f.customer_id JOIN prod_enc p ON p.value = f.product_id "
    "JOIN pair_enc k ON k.value = f.customer_id || '_' || CAST(f.product_id AS VARCHAR))"
)
FEATURE_PREFIX = f"{PANEL_PREFIX}, {FEATURES_CTE}, {ENCODERS_CTE}, {FEATURE_TABLE_CTE}"

# History lookup of the score_requests rows against the active panel.
LOOKUP_CTE = """
req AS (SELECT request_id, customer_id, product_id, order_month FROM score_requests),
vis AS (SELECT r.request_id, a.has_purchased AS y,
        row_number() OVER (PARTITION BY r.request_id ORDER BY a.order_month DESC) AS k
        FROM req r JOIN active a ON a.customer_id = r.customer_id AND a.product_id = r.product_id
        AND a.order_month <= r.order_month),
bef AS (SELECT r.request_id, a.has_purchased AS y,
        row_number() OVER (PARTITION BY r.request_id ORDER BY a.order_month DESC) AS k
        FROM req r JOIN active a ON a.customer_id = r.customer_id AND a.product_id = r.product_id
        AND a.order_month < r.order_month),
vagg AS (SELECT request_id, COUNT(*) AS n, AVG(y) FILTER (WHERE k <= 3) AS roll FROM vis GROUP BY request_id),
bagg AS (SELECT request_id, MAX(y) FILTER (WHERE k = 1) AS prev, AVG(y) FILTER (WHERE k <= 3) AS roll_lag
         FROM bef GROUP BY request_id),
look AS (SELECT r.request_id, r.customer_id, r.product_id, r.order_month,
         COALESCE(v.n > 0, false) AS has_history,
         CASE WHEN v.n > 0 THEN CAST(COALESCE(b.prev, 0) AS DOUBLE) END AS prev_month_purchase,
         CASE WHEN v.n > 0 THEN v.roll END AS rolling_3month,
         CASE WHEN v.n > 0 THEN COALESCE(b.roll_lag, 0) END AS rolling_lagged
         FROM req r LEFT JOIN vagg v ON v.request_id = r.request_id LEFT JOIN bagg b ON b.request_id = r.request_id)
"""
CODES_CTE = """
codes AS (SELECT r.request_id, c.code AS customer_code, p.code AS product_code, k.code AS pair_code
          FROM score_requests r LEFT JOIN cust_enc c ON c.value = r.customer_id
          LEFT JOIN prod_enc p ON p.value = r.product_id
          LEFT JOIN pair_enc k ON k.value = r.customer_id || '_' || CAST(r.product_id AS VARCHAR))
"""
REQUEST_FEATURES_CTE = """
rf AS (SELECT l.request_id, l.has_history AND c.customer_code IS NOT NULL AND c.product_code IS NOT NULL
              AND c.pair_code IS NOT NULL AS usable, c.customer_code, c.product_code, c.pair_code,
              l.order_month, l.prev_month_purchase, l.rolling_3month
       FROM look l JOIN codes c ON c.request_id = l.request_id)
"""
REQUEST_PREFIX = f"{FEATURE_PREFIX}, {LOOKUP_CTE}, {CODES_CTE}, {REQUEST_FEATURES_CTE}"

LAG_FEATURE_SQL = f"{FEATURE_PREFIX} SELECT customer_id, product_id, order_month, has_purchased, prev_month_purchase FROM feat"
ROLLING_FEATURE_SQL = f"{FEATURE_PREFIX} SELECT customer_id, product_id, order_month, has_purchased, rolling_3month FROM feat"
ROLLING_FEATURE_LAGGED_SQL = (
    f"{FEATURE_PREFIX} SELECT customer_id, product_id, order_month, has_purchased, "
    "CAST(rolling_lagged AS DOUBLE) AS rolling_3month FROM feat"
)
MONTH_CYCLE_SQL = f"{FEATURE_PREFIX} SELECT customer_id, product_id, order_month, month_sin, month_cos FROM feat"
PAIR_KEY_SQL = (
    f"{FEATURE_PREFIX} SELECT DISTINCT customer_id, product_id, customer_id || '_' || CAST(product_id AS VARCHAR) "
    "AS pair_key FROM active"
)
CUSTOMER_ENCODER_SQL = f"{FEATURE_PREFIX} SELECT value, code FROM cust_enc"
PRODUCT_ENCODER_SQL = f"{FEATURE_PREFIX} SELECT value, code FROM prod_enc"
PAIR_ENCODER_SQL = f"{FEATURE_PREFIX} SELECT value, code FROM pair_enc"
FEATURE_TABLE_SQL = f"{FEATURE_PREFIX} SELECT * FROM ft"
ENCODER_ROUNDTRIP_SQL = (
    f"{FEATURE_PREFIX} SELECT 'customer' AS encoder, value, code FROM cust_enc UNION ALL "
    "SELECT 'product', CAST(value AS VARCHAR), code FROM prod_enc UNION ALL SELECT 'pair', value, code FROM pair_enc"
)
CSV_HISTORY_ROUNDTRIP_SQL = f"{PANEL_PREFIX} SELECT * FROM active"
HISTORY_ASOF_SQL = (
    f"{FEATURE_PREFIX}, {LOOKUP_CTE} SELECT request_id, customer_id, product_id, order_month, has_history, "
    "prev_month_purchase, rolling_3month FROM look"
)
HISTORY_ASOF_LAGGED_SQL = (
    f"{FEATURE_PREFIX}, {LOOKUP_CTE} SELECT request_id, customer_id, product_id, order_month, has_history, "
    "prev_month_purchase, CAST(rolling_lagged AS DOUBLE) AS rolling_3month FROM look"
)
APPLY_ENCODERS_SQL = (
    f"{FEATURE_PREFIX}, {CODES_CTE} SELECT request_id, customer_code, product_code, pair_code, "
    "customer_code IS NOT NULL AND product_code IS NOT NULL AND pair_code IS NOT NULL AS seen FROM codes"
)
REQUEST_FEATURES_SQL = f"""{REQUEST_PREFIX}
SELECT request_id,
  CASE WHEN usable THEN customer_code END AS customer_code,
  CASE WHEN usable THEN product_code END AS product_code,
  CASE WHEN usable THEN sin(2 * pi() * order_month / 12) END AS month_sin,
  CASE WHEN usable THEN cos(2 * pi() * order_month / 12) END AS month_cos,
  CASE WHEN usable THEN pair_code END AS pair_code,
  CASE WHEN usable THEN prev_month_purchase END AS prev_month_purchase,
  CASE WHEN usable THEN rolling_3month END AS rolling_3month,
  usable
FROM rf"""
VERDICTS_SQL = f"""{REQUEST_PREFIX},
pred AS (SELECT request_id, CASE WHEN NOT usable THEN NULL
                 WHEN rolling_3month > 0 AND prev_month_purchase = 0 THEN 1 ELSE 0 END AS prediction FROM rf)
SELECT request_id, CAST(prediction AS INTEGER) AS prediction,
  CASE WHEN prediction IS NULL THEN 'This customer never purchased this product.'
       WHEN prediction = 1 THEN 'Will buy' WHEN prediction = 0 THEN 'Won''t buy' ELSE 'Unknown' END AS verdict
FROM pred"""
HISTORY_SLICE_SQL = f"""{PANEL_PREFIX},
first_pair AS (SELECT customer_id, product_id FROM active ORDER BY customer_id, product_id LIMIT 1)
SELECT a.customer_id, a.product_id, a.order_month, a.has_purchased FROM active a
JOIN first_pair f ON a.customer_id = f.customer_id AND a.product_id = f.product_id WHERE a.order_month <= 6"""
FEATURE_PARITY_CHECK_SQL = (
    "SELECT CAST(NULL AS VARCHAR) AS customer_id, CAST(NULL AS BIGINT) AS product_id, CAST(NULL AS INTEGER) "
    "AS order_month, CAST(NULL AS DOUBLE) AS train_prev, CAST(NULL AS DOUBLE) AS lookup_prev, "
    "CAST(NULL AS DOUBLE) AS train_rolling, CAST(NULL AS DOUBLE) AS lookup_rolling WHERE false"
)
DATED_REQUESTS_SQL = r"""
WITH d AS (SELECT request_id, order_date,
  CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}')
         THEN CAST(month(try_strptime(order_date, '%Y-%m-%d')) AS INTEGER)
       WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
         THEN CAST(month(try_strptime(order_date, '%Y-%m-%dT%H:%M:%S')) AS INTEGER) END AS order_month
  FROM score_requests WHERE order_month IS NULL AND order_date IS NOT NULL)
SELECT request_id, order_date, order_month, order_month IS NOT NULL AS valid FROM d"""
STRICT_REQUEST_VALIDATION_SQL = """
SELECT request_id, CASE WHEN customer_id IS NULL OR customer_id = '' THEN 'customer_id'
  WHEN product_id IS NULL THEN 'product_id'
  WHEN order_month IS NULL OR order_month NOT BETWEEN 1 AND 12 THEN 'order_month' END AS error
FROM score_requests"""
VALIDATE_REQUESTS_SQL = r"""
WITH firsts AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY received_at) AS rn
                FROM request_log) WHERE rn = 1),
v AS (SELECT msg_id, received_at, CASE WHEN json_valid(body) THEN body END AS body FROM firsts),
t AS (SELECT msg_id, received_at, body, COALESCE(json_type(body) = 'OBJECT', false) AS obj FROM v),
f AS (SELECT msg_id, received_at, obj,
  CASE WHEN obj AND json_type(body, '$.customer_id') = 'VARCHAR' THEN json_extract_string(body, '$.customer_id') END AS c,
  CASE WHEN NOT obj THEN NULL
       WHEN json_type(body, '$.product_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(body, '$.product_id') AS BIGINT)
       WHEN json_type(body, '$.product_id') = 'DOUBLE' AND CAST(json_extract(body, '$.product_id') AS DOUBLE) = floor(CAST(json_extract(body, '$.product_id') AS DOUBLE))
         THEN TRY_CAST(CAST(json_extract(body, '$.product_id') AS DOUBLE) AS BIGINT)
       WHEN json_type(body, '$.product_id') = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.product_id'), '[+-]?[0-9]+')
         THEN TRY_CAST(json_extract_string(body, '$.product_id') AS BIGINT) END AS p,
  CASE WHEN NOT obj THEN NULL
       WHEN json_type(body, '$.order_month') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(body, '$.order_month') AS INTEGER)
       WHEN json_type(body, '$.order_month') = 'DOUBLE' AND CAST(json_extract(body, '$.order_month') AS DOUBLE) = floor(CAST(json_extract(body, '$.order_month') AS DOUBLE))
         THEN TRY_CAST(CAST(json_extract(body, '$.order_month') AS DOUBLE) AS INTEGER)
       WHEN json_type(body, '$.order_month') = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.order_month'), '[+-]?[0-9]+')
         THEN TRY_CAST(json_extract_string(body, '$.order_month') AS INTEGER) END AS m
  FROM t),
e AS (SELECT *, CASE WHEN NOT obj THEN 'malformed' WHEN c IS NULL THEN 'customer_id' WHEN p IS NULL THEN 'product_id'
                     WHEN m IS NULL THEN 'order_month' END AS error FROM f)
SELECT msg_id, received_at, CASE WHEN error IS NULL THEN c END AS customer_id,
  CASE WHEN error IS NULL THEN p END AS product_id, CASE WHEN error IS NULL THEN m END AS order_month, error FROM e"""
LEAK_CHECK_SQL = f"""{FEATURE_PREFIX},
s AS (SELECT true AS include_current, rolling_3month AS score, has_purchased AS y FROM feat
      UNION ALL SELECT false, rolling_lagged, has_purchased FROM feat),
g AS (SELECT include_current, score, SUM(y) AS pos, SUM(1 - y) AS neg FROM s GROUP BY include_current, score),
c AS (SELECT *, COALESCE(SUM(neg) OVER (PARTITION BY include_current ORDER BY score
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below FROM g)
SELECT include_current, CASE WHEN SUM(pos) > 0 AND SUM(neg) > 0
  THEN SUM(pos * (neg_below + 0.5 * neg)) / (SUM(pos) * SUM(neg)) END AS auc
FROM c GROUP BY include_current"""


def lag_feature(spark: SparkSession, base_dir: str) -> DataFrame:
    """Previous month's purchase flag of every active-panel row."""
    return features.add_lag(ShopPlan(spark, base_dir).active_panel)


def rolling_feature(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three-month mean purchase flag, current month included."""
    return features.add_rolling(ShopPlan(spark, base_dir).active_panel, include_current=True)


def rolling_feature_lagged(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leak-free three-month mean over the months before the current one."""
    return features.add_rolling(ShopPlan(spark, base_dir).active_panel, include_current=False)


def month_cycle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seasonal sine and cosine of every active-panel row's month."""
    rows = ShopPlan(spark, base_dir).active_panel
    return features.add_month_cycle(rows).select(*PAIR, "order_month", "month_sin", "month_cos")


def pair_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text key of each active pair."""
    pairs = ShopPlan(spark, base_dir).pair_months.select(*PAIR)
    return features.add_pair_key(pairs)


def customer_encoder(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer code dictionary fitted on the active panel."""
    return ShopPlan(spark, base_dir).encoders.customer


def product_encoder(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product code dictionary fitted on the active panel."""
    return ShopPlan(spark, base_dir).encoders.product


def pair_encoder(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pair-key code dictionary fitted on the active panel."""
    return ShopPlan(spark, base_dir).encoders.pair


def feature_table(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Seven model features and the label of every active-panel row, also written as
    CSV with a header to ``folder``, overwriting it (by default a new workspace folder)."""
    table = ShopPlan(spark, base_dir).feature_table
    files.write_csv(table, folder or new_folder(spark, "features"))
    return table


def encoder_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three fitted dictionaries after writing them and reading them back."""
    folder = new_folder(spark, "encoders")
    encoding.write_encoders(ShopPlan(spark, base_dir).encoders, folder)
    return encoding.encoder_rows(encoding.read_encoders(spark, folder))


def csv_history_roundtrip(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """The active panel after writing it as CSV history and reading it back typed.  The
    history in ``folder`` is overwritten (by default a new workspace folder is used)."""
    folder = folder or new_folder(spark, "history")
    files.write_history_csv(ShopPlan(spark, base_dir).active_panel, folder)
    return files.read_history_csv(spark, folder)


def _requests(plan: ShopPlan) -> DataFrame:
    return plan.shop.score_requests.select("request_id", "customer_id", "product_id", "order_month")


def history_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    """Previous-month flag and three-month mean for every scoring request."""
    plan = ShopPlan(spark, base_dir)
    return history.lookup_in_month_sets(_requests(plan), plan.pair_months, include_current=True)


def history_asof_lagged(spark: SparkSession, base_dir: str) -> DataFrame:
    """History lookup with the leak-free mean of the three months before."""
    plan = ShopPlan(spark, base_dir)
    return history.lookup_in_month_sets(_requests(plan), plan.pair_months, include_current=False)


def publish_history(spark: SparkSession, base_dir: str, folder: str, files: int | None = None) -> None:
    """Write the history of every bought pair to ``folder`` for lookups of single pairs,
    in place of what an earlier call wrote there."""
    history.write_sorted_history(ShopPlan(spark, base_dir).pair_months, folder, files)


def history_slice(
    spark: SparkSession,
    base_dir: str,
    customer_id: str | None = None,
    product_id: int | None = None,
    target_month: int = 6,
    folder: str | None = None,
) -> DataFrame:
    """One pair's history up to and including ``target_month``; by default the first
    active pair in key order.  With the ``folder`` of a published history, only the files
    that may hold the pair are read, and the orders not at all."""
    pairs = spark.read.parquet(folder) if folder else ShopPlan(spark, base_dir).pair_months
    panel_rows = panel.expand_months(pairs)
    if customer_id is None or product_id is None:
        first = pairs.agg(F.min(F.struct(*PAIR)).alias("p")).collect()[0]["p"]
        if first is None:
            return panel_rows.limit(0)
        customer_id, product_id = first["customer_id"], first["product_id"]
    return history.history_slice(panel_rows, customer_id, product_id, target_month)


def apply_encoders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes of each request's customer, product and pair; null when unseen."""
    plan = ShopPlan(spark, base_dir)
    coded = encoding.encode(plan.shop.score_requests.select("request_id", *PAIR), plan.encoders)
    seen = F.col("customer_code").isNotNull() & F.col("product_code").isNotNull() & F.col("pair_code").isNotNull()
    return coded.select("request_id", "customer_code", "product_code", "pair_code", seen.alias("seen"))


def request_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model feature row of each scoring request, in training order."""
    plan = ShopPlan(spark, base_dir)
    rows = requests.request_features(_requests(plan), plan.pair_months, plan.encoders)
    return rows.select("request_id", *features.FEATURES, "usable")


def verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict text of each request from the model-free rule's prediction."""
    plan = ShopPlan(spark, base_dir)
    rows = requests.request_features(_requests(plan), plan.pair_months, plan.encoders)
    return requests.rule_verdicts(rows)


def dated_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month of year of requests that carry a date text instead of a month."""
    return requests.dated_requests(ShopPlan(spark, base_dir).shop.score_requests)


def strict_request_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """First broken field rule of each typed request, months limited to 1..12."""
    return requests.strict_validation(ShopPlan(spark, base_dir).shop.score_requests)


def validate_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed requests or an error code from raw request bodies; invalid messages are
    also written with their body to a quarantine folder."""
    checked = requests.validate_messages(ShopPlan(spark, base_dir).shop.request_log)
    folder = new_folder(spark, "quarantine")
    checked.where(F.col("error").isNotNull()).select("msg_id", "body", "error").write.mode("overwrite").parquet(folder)
    return checked.drop("body")


def feature_parity_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Panel rows whose request-time lookup differs from the training features
    (correct output is empty).

    Every panel row is sent as a request that carries its training features along,
    so one lookup join answers it and no join back to the training rows is needed.  Pairs
    are dealt out before their twelve requests are made, so that no request is shuffled,
    and looked up by hash, so that none is sorted.
    """
    plan = ShopPlan(spark, base_dir)
    trained = features.month_set_features(plan.pair_months.repartition(*PAIR)).select(
        *PAIR,
        "order_month",
        F.col("prev_month_purchase").alias("train_prev"),
        F.col("rolling_3month").alias("train_rolling"),
    )
    looked = history.lookup_in_month_sets(trained, plan.pair_months.hint("shuffle_hash"), include_current=True)
    differs = (
        ~F.col("has_history")
        | F.col("prev_month_purchase").isNull()
        | F.col("rolling_3month").isNull()
        | (F.abs(F.col("train_prev") - F.col("prev_month_purchase")) > 1e-9)
        | (F.abs(F.col("train_rolling") - F.col("rolling_3month")) > 1e-9)
    )
    return looked.where(differs).select(
        *PAIR,
        "order_month",
        "train_prev",
        F.col("prev_month_purchase").alias("lookup_prev"),
        "train_rolling",
        F.col("rolling_3month").alias("lookup_rolling"),
    )


def leak_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC AUC of the rolling mean with and without the labelled month."""
    from basketcast.operators.metrics import roc_auc

    panel_rows = ShopPlan(spark, base_dir).active_panel
    parts = []
    for include in (True, False):
        scored = features.add_rolling(panel_rows, include_current=include)
        auc = roc_auc(scored, label="has_purchased", score="rolling_3month")
        parts.append(auc.select(F.lit(include).alias("include_current"), "auc"))
    return parts[0].unionByName(parts[1])

