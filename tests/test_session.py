"""Work tables of a job: written, read back and removed."""

from pathlib import Path

import pytest

from delaylake.session import WorkTables


def test_work_tables_are_read_back_and_removed(spark):
    work = WorkTables(spark)
    before = spark.conf.get(WorkTables.SHUFFLE_CLEANUP, "false")
    numbers = spark.range(20)
    tens = work.write("tens", numbers.groupBy((numbers.id % 10).alias("digit")).count())
    none = work.write("none", numbers.where("id < 0"))
    assert sorted(map(tuple, tens.collect())) == [(k, 2) for k in range(10)]
    assert none.columns == ["id"] and none.count() == 0
    assert spark.conf.get(WorkTables.SHUFFLE_CLEANUP, "false") == before
    gone, stays = Path(work.paths["tens"]), Path(work.paths["none"])
    work.remove("tens")
    assert not gone.exists() and stays.exists()
    with pytest.raises(KeyError):
        work.remove("tens")
