"""The prediction of payments is held against what users then did."""

import pytest
from pyspark.sql import functions as F

from clickstream.plans.purchases import purchase_prediction, squared_error
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def actions(spark):
    return spark.read.parquet(data_dir("sf0.1") + "/visit_actions.parquet")


def test_scores_fit_the_last_week(actions):
    predicted = purchase_prediction(actions).cache()
    result = squared_error(predicted).first()
    assert result.users >= 200 and result.error <= 1.1 * result.paid * (1 - result.paid) + 0.01
    assert predicted.where("score IS NULL OR score < 0 OR score > 1").isEmpty()
    assert predicted.select("score").distinct().count() > 100


def test_the_last_week_teaches_nothing(actions):
    last = actions.agg(F.date_sub(F.max(F.to_date("action_time")), 6)).first()[0]
    silent = actions.withColumn("pay_category_ids", F.when(F.to_date("action_time") < F.lit(last), F.col("pay_category_ids")))
    before, after = ({r.user_id: r.score for r in purchase_prediction(a).collect()} for a in (actions, silent))
    assert before.keys() == after.keys() and all(abs(before[u] - after[u]) < 1e-6 for u in before)


def test_short_and_empty_logs(actions):
    day = actions.where("action_date = '2026-03-05'")
    assert all(r.score == 0 for r in purchase_prediction(day).collect())
    assert purchase_prediction(actions.limit(0)).collect() == []
