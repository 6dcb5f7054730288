"""Merging small files of the loaded table, and the report on its hour folders."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.plans import streams
from ledgerline.sources import landing
from ledgerline.streaming import upkeep
from ledgerline.streaming.landing_stream import landing_paths, read_loaded, run_incremental_load
from tests.oracle import assert_same_rows, run_sql


def state(df) -> dict[int, tuple]:
    return {r.step: tuple(r)[1:] for r in df.collect()}


def test_merging_keeps_every_row(spark, tmp_path, sf_small):
    lines = spark.read.parquet(f"{sf_small}/payment_files.parquet")
    early, late = lines.where(F.xxhash64("file_name") % 4 != 0), lines.where(F.xxhash64("file_name") % 4 == 0)
    root = str(tmp_path)
    table = upkeep.load_in_turns(early, root, turns=3)
    crowded = upkeep.crowded_folders(upkeep.table_files(spark, table))
    steps = sorted(r.step for r in crowded.collect())
    assert len(steps) > 1
    # A run that stops midway has merged only some of the hours.
    upkeep.merge_folders(spark, table, crowded.where(F.col("step").isin(steps[::2])))
    want = landing.clean_transactions(early)
    assert_same_rows(read_loaded(spark, table), want.toPandas())
    done = state(upkeep.compact_table(spark, table))
    assert all(after == 1 and before >= 1 for _, before, after in done.values())
    assert sum(rows for rows, _, _ in done.values()) == want.count()
    assert_same_rows(read_loaded(spark, table), want.toPandas())
    files = upkeep.table_files(spark, table).select("file").toPandas()
    again = state(upkeep.compact_table(spark, table))
    assert {s: (r, b, a) for s, (r, b, a) in again.items()} == {s: (r, 1, 1) for s, (r, _, _) in done.items()}
    assert_same_rows(upkeep.table_files(spark, table).select("file"), files)
    # Later loads add to merged hours, and can be merged in turn.
    late.write.mode("append").parquet(f"{root}/landing")
    paths = landing_paths(root)
    run_incremental_load(spark, f"{root}/landing", table, paths["quarantine"], paths["checkpoint"])
    whole = landing.clean_transactions(lines).toPandas()
    assert_same_rows(read_loaded(spark, table), whole)
    assert all(after == 1 for _, _, after in state(upkeep.compact_table(spark, table)).values())
    assert_same_rows(read_loaded(spark, table), whole)


def test_large_hours_get_several_files(spark):
    sizes = [(1, 0, 10), (1, 1, 10), (2, 0, 400), (2, 1, 10), (3, 0, 950), (3, 1, 10), (3, 2, 10), (4, -(5 << 20), 3), (4, 7, 3)]
    files = spark.createDataFrame(sizes, "step int, load_batch long, bytes long")
    assert state(upkeep.crowded_folders(files, target_bytes=100)) == {1: (-(2 << 20), 1), 3: (-(3 << 20), 2), 4: (-(8 << 20) - 1, 1)}


def test_jobs_over_a_folder(spark, sf_small):
    per_file = landing.CURATE_TRANSACTIONS_SQL.rstrip().rsplit("SELECT", 1)[0] + """
        , f AS (SELECT step, file_name, count(*) AS n FROM q WHERE reason IS NULL GROUP BY 1, 2)
        SELECT step, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n) - arg_min(n, file_name) AS BIGINT) AS late_rows FROM f GROUP BY step"""
    want = run_sql(sf_small, per_file)
    health = streams.step_partition_health(spark, sf_small)
    assert health.where("files < 1 OR files > rows").count() == 0
    assert_same_rows(health.select("step", "rows", "late_rows"), want)
    compacted = streams.compact_step_partitions(spark, sf_small)
    assert compacted.where("files_after < 1 OR files_after > files_before").count() == 0
    assert_same_rows(compacted.select("step", "rows"), want[["step", "rows"]])
