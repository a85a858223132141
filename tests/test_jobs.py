"""Jobs that write their result for a folder of tables."""

from velora.plans import catalog, reports


def test_planning_jobs(spark, sf001, scratch):
    for name in ("station_capacity_plan", "station_demand_forecast"):
        job, inputs = reports.JOBS[name]
        assert inputs == ["data_dir"]
        written = job(spark, sf001, f"{scratch}/{name}")
        assert written.exceptAll(spark.read.parquet(f"{scratch}/{name}/{name}")).count() == 0
        assert written.count() == getattr(catalog, name)(spark, sf001).count() > 0
    errors = {r.model: r.rmse for r in spark.read.parquet(f"{scratch}/station_demand_forecast/errors").collect()}
    assert errors["forecast"] < errors["mean"]
