"""Jobs that go on from what an earlier run left."""

import shutil

from pyspark.sql import functions as F

from postlake.operators import catalog, versions
from postlake.operators.posts import valid_deliveries
from postlake.sources.tables import read_messages


def test_reads_after_compaction_scan_only_later_batches(spark, odd_dir, tmp_path):
    table, plain = str(tmp_path / "posts"), str(tmp_path / "plain")
    rows = versions.with_versions(valid_deliveries(read_messages(spark, odd_dir)))
    view = None
    for batch in range(3):
        for path in (table, plain):
            versions.write_versions(rows.where(F.pmod("offset", F.lit(3)) == batch), path, "feed", batch)
        view = view or catalog.external_table(spark, table, "later_runs_test", replace=True)
        if batch < 2:
            versions.compact(spark, table)
    snapshot = versions.latest_snapshot(spark, table)
    assert snapshot.held == {"feed": 1}
    newer = versions.read_versions(spark, table, after=snapshot.held)
    assert {r[0].split("/")[-2] for r in newer.select(F.input_file_name()).distinct().collect()} == {"batch=2"}
    found, every = versions.scan_posts(spark, table), versions.scan_posts(spark, plain)
    assert found.exceptAll(every).count() == 0 and every.exceptAll(found).count() == 0
    # Neither the table nor the view defined before needs the batches that the base holds.
    for batch in snapshot.held.values():
        shutil.rmtree(f"{table}/writer=feed/batch={batch}")
    assert spark.table("later_runs_test").count() == versions.scan_posts(spark, table).count() == every.count()
