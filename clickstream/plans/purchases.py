"""Who will buy: each user's chance of paying in the coming week, learned from the log itself."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstream.functions import list_size, utc_date

WEEK = 7
HABITS = ["views", "clicks", "orders", "payments", "days", "paying_days", "since_last", "since_payment"]


def daily_behaviour(actions: DataFrame) -> DataFrame:
    """``user_id, day`` and how often the user viewed, clicked, ordered and paid on that day. Repeated rows count once."""
    rows = actions.select("user_id", "session_id", "action_time", "page_id", "click_category_id", "order_category_ids", "pay_category_ids").distinct()
    return rows.groupBy("user_id", utc_date("action_time").alias("day")).agg(
        F.count(F.lit(1)).alias("views"), F.count_if(F.col("click_category_id") != -1).alias("clicks"),
        F.count_if(list_size("order_category_ids") > 0).alias("orders"), F.count_if(list_size("pay_category_ids") > 0).alias("payments"))


def habits_before(days: DataFrame, end: str) -> DataFrame:
    """One row for each user with a day before ``end``: habits up to then, and whether they ``paid`` in the week from ``end`` on."""
    end = F.lit(end).cast("date")
    past, payment = F.col("day") < end, F.col("payments") > 0
    before = F.datediff(end, F.when(past, F.col("day")))
    return days.where(F.col("day") < F.date_add(end, WEEK)).groupBy("user_id").agg(
        *[F.log1p(F.sum(F.when(past, F.col(c)).otherwise(0))).alias(c) for c in ("views", "clicks", "orders", "payments")],
        F.log1p(F.count_if(past)).alias("days"), F.log1p(F.count_if(past & payment)).alias("paying_days"),
        F.log1p(F.min(before)).alias("since_last"), F.log1p(F.coalesce(F.min(F.when(payment, before)), F.lit(365))).alias("since_payment"),
        F.max(~past & payment).alias("paid")).where("since_last IS NOT NULL")


def purchase_prediction(actions: DataFrame) -> DataFrame:
    """``user_id, score, paid`` for each user known before the log's last week.

    The score is the chance of a payment in that week. It is learned one week
    earlier: from what users did before the week before the last, and whether they then paid in it.
    The last week itself only tells whether the prediction came true. If the
    log has no such earlier week, or all or none of its users paid, the share of payers is everyone's score.
    """
    days = daily_behaviour(actions)
    last = days.agg(F.date_sub(F.max("day"), WEEK - 1).cast("string"), F.date_sub(F.max("day"), 2 * WEEK - 1).cast("string")).first()
    if last[0] is None:
        return days.select("user_id", F.lit(0.0).alias("score"), F.lit(False).alias("paid"))
    assemble = VectorAssembler(inputCols=HABITS, outputCol="habits")
    known, earlier = habits_before(days, last[0]), habits_before(days, last[1])
    share = earlier.agg(F.avg(F.col("paid").cast("double"))).first()[0]
    if share in (None, 0.0, 1.0):
        return known.select("user_id", F.lit(share or 0.0).alias("score"), "paid")
    learned = LogisticRegression(featuresCol="habits", labelCol="label", regParam=0.01).fit(assemble.transform(earlier.withColumn("label", F.col("paid").cast("double"))))
    return learned.transform(assemble.transform(known)).select("user_id", vector_to_array("probability")[1].alias("score"), "paid")


def squared_error(predicted: DataFrame) -> DataFrame:
    """One row: ``users``, the share who ``paid``, and the mean squared ``error`` of the scores."""
    paid = F.col("paid").cast("double")
    return predicted.agg(F.count(F.lit(1)).alias("users"), F.avg(paid).alias("paid"), F.avg(F.pow(F.col("score") - paid, F.lit(2))).alias("error"))
