"""Products that are bought together, by the orders they share.

The pairs of an order grow with the square of its products. Orders of more than
``PIECE`` products are therefore cut: each piece of products meets all products
of the order in a task of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeloom.functions import ids
from storeloom.operators.grouping import with_scalars
from storeloom.operators.materialize import materialize

PIECE = 500


def products_bought_together(lines: DataFrame, products: DataFrame, piece: int = PIECE) -> DataFrame:
    """Every pair of products on a common order, how often, and its lift over chance.

    ``lines`` has ``order_id, product_id``; rows without an order or a valid
    product id don't count, and a product counts once for each order.
    ``products`` is the product dimension, which gives the names.
    """
    bought = materialize(lines.select("order_id", ids.strict_id("product_id", ids.PRODUCT).alias("product")).dropna().distinct(), "baskets")
    large = bought.groupBy("order_id").count().where(F.col("count") > piece).select(
        "order_id", F.ceil(F.col("count") / piece).cast("int").alias("pieces"))
    cut = bought.join(materialize(large, "large-orders"), "order_id", "left").withColumn("pieces", F.coalesce("pieces", F.lit(1)))
    first = cut.select("order_id", F.pmod(F.xxhash64("product"), F.col("pieces")).cast("int").alias("piece"), F.col("product").alias("product_a"))
    second = cut.select("order_id", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"), F.col("product").alias("product_b"))
    pairs = first.join(second, ["order_id", "piece"]).where("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count("*").alias("orders_together"))
    orders = bought.groupBy("product").agg(F.count("*").alias("orders"))
    names = products.where("is_current").select(F.col("product_id").alias("product"), "product_name")
    known = materialize(orders.join(names, "product", "left"), "products")
    for side in ("a", "b"):
        pairs = pairs.join(known.toDF(f"product_{side}", f"orders_{side}", f"name_{side}"), f"product_{side}")
    counted = with_scalars(pairs, bought.agg(F.count_distinct("order_id").alias("n")))
    lift = F.col("orders_together").cast("double") * F.col("n") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return counted.select("product_a", "product_b", "name_a", "name_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
