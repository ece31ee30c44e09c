"""The continuous landing load neither loses nor doubles records when a batch
is redone, a file is split over batches or delivered again, or a new checkpoint
is used.  Lines are made up."""

import datetime

import pytest
from rxlake.schemas import SOURCE_NAMES
from rxlake.streaming import landing_stream


WHEN = datetime.datetime(2026, 1, 1)


class Crash(RuntimeError):
    pass


class CrashingLoader(landing_stream.LandingLoader):
    def commit(self, spark, load):
        raise Crash("stopped before recording the batch")


def _lines(path, n):
    header = ",".join(SOURCE_NAMES)
    body = [f"{i},Name{i},First,City,TX,48,Dentist,S,A,A,{i + 10},1.5,30,{i}.25,,,,,,,," for i in range(n)]
    return [(path, k + 1, line) for k, line in enumerate([header, *body])]


def _listing(spark, *files):
    sizes = [(f[0][0], sum(len(line) + 1 for _, _, line in f)) for f in files]
    return lambda: spark.createDataFrame(sizes, "path string, size_bytes bigint")


def _deliver(spark, drop, lines):
    """Each line in a file of its own, so that a micro-batch takes a few lines."""
    rows = [(*line, WHEN) for line in lines]
    spark.createDataFrame(rows, landing_stream.LINES_SCHEMA).repartition(len(rows), "line_number").write.mode(
        "append").parquet(drop)


def _load(spark, drop, listing, out, checkpoint, max_files=None):
    landing_stream.start_landing_load(
        landing_stream.read_landing_stream(spark, drop, max_files), listing, out, checkpoint, available_now=True
    ).awaitTermination()
    loaded = landing_stream.loaded_records(spark, out).select("report_year", "record_number").collect()
    return sorted(map(tuple, loaded))


def test_files_split_over_batches_and_new_checkpoints(spark, tmp_path):
    drop, out = str(tmp_path / "drop"), str(tmp_path / "out")
    a, b = _lines("landing/year=2024/a.csv", 6), _lines("landing/year=2023/b.csv", 2)
    listing = _listing(spark, a, b)
    _deliver(spark, drop, a[:4])
    assert _load(spark, drop, listing, out, str(tmp_path / "c1"), 2) == []
    _deliver(spark, drop, a[4:])
    of_a = [(2024, i) for i in range(1, 7)]
    assert _load(spark, drop, listing, out, str(tmp_path / "c1"), 2) == of_a
    # Delivered again, together with another file, to a stream that starts anew.
    _deliver(spark, drop, a + b)
    assert _load(spark, drop, listing, out, str(tmp_path / "c2")) == [(2023, 1), (2023, 2), *of_a]
    assert _load(spark, drop, listing, out, str(tmp_path / "c1")) == [(2023, 1), (2023, 2), *of_a]
    assert sum(r["rows"] for r in landing_stream.state_totals(spark, out).collect()) == 8


def test_redone_batch_is_written_once(spark, tmp_path):
    drop, out, ck = str(tmp_path / "drop"), str(tmp_path / "out"), str(tmp_path / "ck")
    first, more = _lines("landing/year=2024/a.csv", 5), _lines("landing/year=2023/b.csv", 3)
    listing = _listing(spark, first, more)
    _deliver(spark, drop, first)

    loader = CrashingLoader(out, listing)
    loader.prepare(spark)
    query = (landing_stream.read_landing_stream(spark, drop).writeStream.foreachBatch(loader)
             .option("checkpointLocation", ck).trigger(availableNow=True).start())
    with pytest.raises(Exception):
        query.awaitTermination()
    # The rows and the state increment of the failed batch are already written.
    assert landing_stream.loaded_records(spark, out).count() == 5
    assert landing_stream.state_totals(spark, out).collect()[0]["rows"] == 5

    _deliver(spark, drop, more)
    _load(spark, drop, listing, out, ck)
    got = landing_stream.loaded_records(spark, out)
    assert got.count() == 8
    assert got.select("file_path", "record_number").distinct().count() == 8
    totals = {r["report_year"]: r for r in landing_stream.state_totals(spark, out).collect()}
    assert totals[2024]["rows"] == 5 and totals[2023]["rows"] == 3
    assert totals[2024]["total_claims"] == sum(i + 10 for i in range(5))
    assert totals[2024]["total_prescribers"] == 5
    assert landing_stream.quarantined_records(spark, out).count() == 0


def test_unlisted_file_waits_and_each_batch_reads_the_listing_once(spark, tmp_path):
    drop, out, ck = str(tmp_path / "drop"), str(tmp_path / "out"), str(tmp_path / "ck")
    a, b = _lines("landing/year=2024/a.csv", 3), _lines("landing/year=2023/b.csv", 2)
    # A line without text adds nothing to its file, which never gets whole.
    c = [*_lines("landing/year=2023/c.csv", 2), ("landing/year=2023/c.csv", 4, None)]
    read = spark.sparkContext.accumulator(0)

    def listing_of(*files):
        sizes = [(f[0][0], sum(len(line or "1,2") + 1 for _, _, line in f)) for f in files]

        def counted(row):
            read.add(1)
            return row
        return lambda: spark.createDataFrame(spark.sparkContext.parallelize(sizes, 1).map(counted), "path string, size_bytes bigint")

    _deliver(spark, drop, a + c)
    assert _load(spark, drop, listing_of(b, c), out, ck) == []
    assert read.value == 2
    _deliver(spark, drop, b)
    assert _load(spark, drop, listing_of(a, b, c), out, ck) == [(2023, 1), (2023, 2), (2024, 1), (2024, 2), (2024, 3)]
    assert read.value == 5
    logged = spark.read.parquet(f"{out}/files").select("file_path").collect()
    assert sorted(r["file_path"] for r in logged) == [b[0][0], a[0][0]]
