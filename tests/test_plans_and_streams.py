"""Plan shape checks and a small streaming run."""

from __future__ import annotations


from portico.plans import funds


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ranking_plans_stay_in_the_jvm_and_never_gather(spark, sf001):
    for job in (funds.fund_ranking, funds.fund_asset_dense_rank):
        df = job(spark, sf001)
        df.write.format("noop").mode("overwrite").save()
        plan = _plan(df)
        assert "EvalPython" not in plan
        # Ranks come from per-bucket row numbers, never a dense_rank window over a
        # whole group (single-partition steps only see per-bucket size tables).
        assert "dense_rank" not in plan
        assert "_bucket" in plan
