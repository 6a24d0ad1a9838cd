"""Tables that a job writes on its way."""

from __future__ import annotations

import time
from pathlib import Path

from lakeloom.llm.common import staged


def shuffle_files(spark) -> set[Path]:
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {file for folder in folders for file in Path(folder).rglob("shuffle_*.data")}


def test_a_written_table_leaves_no_shuffle_files(spark):
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    configured, before = spark.conf.get(setting), shuffle_files(spark)
    rows = staged(spark.range(20_000).repartition(4, "id"), "numbers")
    # Spark deletes them in the background.
    until = time.monotonic() + 10
    while shuffle_files(spark) - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert rows.count() == rows.distinct().count() == 20_000
    assert spark.conf.get(setting) == configured
