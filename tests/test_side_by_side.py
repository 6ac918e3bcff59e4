import threading

import pytest

from claimscope.session import at_once
from claimscope.sources.catalog import Catalog


def test_steps_run_at_the_same_time(spark):
    both = threading.Barrier(2, timeout=60)
    assert at_once(lambda: both.wait() >= 0, lambda: spark.range(both.wait() * 0 + 3).count()) == [True, 3]
    with pytest.raises(ZeroDivisionError):
        at_once(lambda: 1, lambda: 1 // 0)


def test_tables_stored_at_the_same_time_are_all_found(spark, scratch_dir):
    catalog = Catalog(spark, f"{scratch_dir}/store")
    at_once(*[lambda k=k: catalog.replace(f"t{k}", "one", spark.range(k)) for k in range(8)])
    for found in (catalog, Catalog(spark, catalog.root)):
        assert [found.read(f"t{k}").count() for k in range(8)] == list(range(8))
