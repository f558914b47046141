import pytest

from clickstream import jobs
from clickstream.plans import users
from tests.conftest import as_multiset, data_dir, duck_for


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(jobs.user_retention, users.USER_RETENTION_SQL), (jobs.unpaid_orders, users.UNPAID_ORDERS_SQL)])
def test_matches_sql(spark, folder, job, sql):
    base = data_dir(folder)
    assert as_multiset(job(spark, base).collect()) == as_multiset(duck_for(base).execute(sql).fetchall())


def test_streamed_rejects_are_those_of_the_parser(spark):
    base = data_dir("sf0.01")
    assert as_multiset(jobs.blacklist_rejects(spark, base).collect()) == as_multiset(jobs.ad_message_rejects(spark, base).collect())


def test_log_job_returns_the_written_ranking(spark):
    from clickstream.plans import funnel
    from clickstream.sources.tables import read_table

    base = data_dir("sf0.01")
    wanted = funnel.category_funnel_from_lines(read_table(spark, base, "action_lines"))
    assert as_multiset(jobs.category_funnel_log(spark, base).collect()) == as_multiset(wanted.collect())


def test_largest_category_of_each_stored_day(spark):
    base = data_dir("odd")
    wanted = duck_for(base).execute("SELECT action_date, max(click_category_id) FROM visit_actions GROUP BY 1").fetchall()
    assert as_multiset(tuple(r)[:2] for r in jobs.partition_max(spark, base).collect()) == as_multiset(wanted)
