import pytest

from terrace.jobs.monitoring.compaction import fold_upserts
from tests.support import data_files

SCHEMA = "id int, owner string, version int, value string"


def test_upsert_compaction_rejects_table_without_upserts(spark, lake):
    lake.store("t", spark.range(1))
    with pytest.raises(ValueError, match="never taken an upsert"):
        fold_upserts(spark, lake.root, "t")
