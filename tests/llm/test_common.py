"""Tables stored between the steps of an operator."""

import time

from telcoflow.llm.common import stored


def shuffle_files(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {files.apply(i).getName() for i in range(files.size()) if files.apply(i).getName().startswith("shuffle_")}


def test_stored_tables_keep_no_shuffle_files(spark):
    before = shuffle_files(spark)
    table = stored(spark.range(1000).repartition(3, "id"))
    for _ in range(50):
        if not shuffle_files(spark) - before:
            break
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert table.count() == 1000
