"""A map of customers by how they order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointmap.functions.values import is_finite
from pointmap.operators import pca
from pointmap.operators import prepare as prep
from pointmap.session import materialize, table

ORDER_FEATURES = ["n_orders", "total", "mean", "largest"]


def order_summaries(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Number of orders and sum, mean and maximum of their known prices, for every customer with an order."""
    price = F.when(is_finite(F.col("o_totalprice").cast("double")), F.col("o_totalprice").cast("double"))
    sums = orders.where("o_custkey is not null").groupBy("o_custkey").agg(
        F.count("*").cast("double").alias("n_orders"), F.sum(price).alias("total"), F.avg(price).alias("mean"), F.max(price).alias("largest"))
    return customers.select("c_custkey", "c_mktsegment").join(sums, F.col("c_custkey") == F.col("o_custkey")).drop("o_custkey")


def map_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer with an order on the two main axes of their ordering habits, labelled by market segment."""
    found = materialize(order_summaries(table(spark, data_dir, "customer"), table(spark, data_dir, "orders")))
    model = prep.fit_model(found, "c_custkey", "c_mktsegment", ORDER_FEATURES, [], {})
    matrix = prep.apply_model(found, model)
    scores = pca.pca_scores(matrix, pca.fit_pca(matrix, 2)).select(F.col("row_id").alias("c_custkey"), "x", "y")
    return scores.join(found.select("c_custkey", F.col("c_mktsegment").alias("label")), "c_custkey")
