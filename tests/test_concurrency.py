"""Tests for running Spark jobs concurrently."""

from functools import partial
from threading import Barrier

import pytest

from lotledger.operators.concurrency import run_together


def test_jobs_inherit_isolated_copies_of_local_properties(spark):
    sc = spark.sparkContext
    write_barrier = Barrier(2, timeout=60)

    def job(name):
        inherited = sc.getLocalProperty("owner")
        sc.setLocalProperty("owner", name)
        write_barrier.wait()
        return inherited, sc.getLocalProperty("owner")

    sc.setLocalProperty("owner", "caller")
    results = run_together(spark, [partial(job, "a"), partial(job, "b")])
    assert results == [("caller", "a"), ("caller", "b")]
    assert sc.getLocalProperty("owner") == "caller"


def test_exception_is_raised_only_after_all_jobs_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_together(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(5).count())]
        )
    assert counts == [5]
