from refinery.__main__ import main


def test_cli_writes_a_result(spark, sf001, scratch):
    main(["state_totals", sf001, "--output", scratch + "/out"])
    assert spark.read.parquet(scratch + "/out").count() > 0
