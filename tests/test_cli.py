"""The command-line runner."""

import os

from cartwheel.__main__ import main


def test_runs_a_job(spark, sf0001, scratch):
    out = os.path.join(scratch, "funnel")
    main(["visitor_funnel", sf0001, out, "--master", "local[2]"])
    assert spark.read.parquet(out).count() > 0
