import os

import pytest

from sightrank.sources.parquet import check_output_path


@pytest.mark.parametrize("spelling", ["{0}/table", "file://{0}/table", "file:{0}/table/", "{0}/x/../table", "{0}/link", "file://{0}/link/part"])
def test_every_spelling_of_an_input_is_refused(spark, scratch, spelling):
    os.mkdir(f"{scratch}/table")
    os.symlink(f"{scratch}/table", f"{scratch}/link")
    with pytest.raises(ValueError, match="overlaps"):
        check_output_path(spelling.format(scratch), [f"{scratch}/table"])
    check_output_path(f"{scratch}/table2", [f"{scratch}/table"])


def test_paths_without_a_scheme_belong_to_the_default_file_system(spark):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    conf.set("fs.defaultFS", "hdfs://names:8020")
    try:
        with pytest.raises(ValueError, match="overlaps"):
            check_output_path("/data/d", ["hdfs://names:8020/data/d"])
        check_output_path("/data/d", ["hdfs://others:8020/data/d", "file:///data/d"])
    finally:
        conf.set("fs.defaultFS", before or "file:///")
