import os
import random
import tempfile

import pytest

from regionpanel.plans import revenue, shops
from regionpanel.sources.catalog import load
from regionpanel.sources.zip_pages import zip_lookup
from regionpanel.streaming import annual_revenue_stream, shop_counts_stream, upserts
from regionpanel.streaming.common import file_stream

from .conftest import assert_same_rows, duck, rows_of_spark


def _land_in_chunks(df, folder, name, chunks, seed, start=0):
    """Writes the rows of ``df`` in shuffled chunks, one Parquet file per chunk."""
    rows = df.collect()
    random.Random(seed).shuffle(rows)
    size = max(1, len(rows) // chunks + 1)
    spark = df.sparkSession
    for i in range(chunks):
        part = rows[i * size:(i + 1) * size]
        if not part:
            continue
        tmp = os.path.join(folder, f"_tmp_{name}_{start + i}")
        spark.createDataFrame(part, df.schema).coalesce(1).write.parquet(tmp)
        produced = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        os.rename(os.path.join(tmp, produced), os.path.join(folder, f"{name}-{start + i:03d}.parquet"))


def _stream(spark, folder, name):
    return file_stream(spark, folder, name, pattern=f"{name}-*.parquet", max_files_per_trigger=1)


def test_revenue_upsert_in_batches_with_restart(spark, sf_small):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = load(spark, sf_small, "revenue_monthly")
    first, second = source.randomSplit([0.5, 0.5], seed=3)
    _land_in_chunks(first, work, "revenue_monthly", 3, seed=1)
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table, checkpoint = f"{state}/table", f"{state}/checkpoint"
    upserts.upsert_stream(spark, _stream(spark, work, "revenue_monthly"), "revenue_monthly", table, checkpoint)
    _land_in_chunks(second, work, "revenue_monthly", 3, seed=2, start=10)
    _land_in_chunks(first.limit(50), work, "revenue_monthly", 1, seed=4, start=20)
    out = upserts.upsert_stream(spark, _stream(spark, work, "revenue_monthly"), "revenue_monthly", table, checkpoint)
    assert_same_rows(out, duck(sf_small), upserts.REVENUE_MONTH_UPSERT_SQL)


def test_annual_revenue_stream_matches_batch(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _land_in_chunks(load(spark, odd_dir, "revenue_monthly"), work, "revenue_monthly", 4, seed=5)
    _land_in_chunks(load(spark, odd_dir, "tax_monthly"), work, "tax_monthly", 3, seed=6)
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = annual_revenue_stream.maintain_annual_revenue(
        spark, _stream(spark, work, "revenue_monthly"), _stream(spark, work, "tax_monthly"), state
    )
    assert_same_rows(out, duck(odd_dir), revenue.ANNUAL_REVENUE_SQL)


def test_shop_counts_stream_matches_batch_with_restart(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    cells = load(spark, odd_dir, "license_cells")
    early, late = cells.randomSplit([0.6, 0.4], seed=9)
    lookup = zip_lookup(load(spark, odd_dir, "zip_pages"))
    _land_in_chunks(early, work, "license_cells", 3, seed=7)
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    shop_counts_stream.maintain_shop_counts(spark, _stream(spark, work, "license_cells"), lookup, state)
    _land_in_chunks(late, work, "license_cells", 3, seed=8, start=10)
    out = shop_counts_stream.maintain_shop_counts(spark, _stream(spark, work, "license_cells"), lookup, state)
    assert rows_of_spark(out) == rows_of_spark(shops.shop_counts_job(spark, odd_dir))


class _FailOnce:
    """Makes the n-th stored-table replacement fail once, as a stop in the middle of a batch."""

    def __init__(self, real, fail_at):
        self.real, self.fail_at, self.calls = real, fail_at, 0

    def __call__(self, *args, **kwargs):
        self.calls += 1
        if self.calls == self.fail_at:
            raise RuntimeError("stopped for the test")
        return self.real(*args, **kwargs)


def test_annual_revenue_stream_survives_a_stop_mid_batch(spark, odd_dir, monkeypatch):
    from regionpanel import storage

    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _land_in_chunks(load(spark, odd_dir, "revenue_monthly"), work, "revenue_monthly", 3, seed=15)
    _land_in_chunks(load(spark, odd_dir, "tax_monthly"), work, "tax_monthly", 2, seed=16)
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # The third replacement is the second batch's month totals: the first batch is done.
    monkeypatch.setattr(storage, "replace_table", _FailOnce(storage.replace_table, fail_at=3))
    with pytest.raises(Exception, match="stopped for the test"):
        annual_revenue_stream.maintain_annual_revenue(
            spark, _stream(spark, work, "revenue_monthly"), _stream(spark, work, "tax_monthly"), state)
    monkeypatch.undo()
    out = annual_revenue_stream.maintain_annual_revenue(
        spark, _stream(spark, work, "revenue_monthly"), _stream(spark, work, "tax_monthly"), state)
    assert_same_rows(out, duck(odd_dir), revenue.ANNUAL_REVENUE_SQL)


def test_shop_counts_stream_survives_a_stop_mid_batch(spark, odd_dir, monkeypatch):
    from regionpanel import storage

    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _land_in_chunks(load(spark, odd_dir, "license_cells"), work, "license_cells", 3, seed=17)
    lookup = zip_lookup(load(spark, odd_dir, "zip_pages"))
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Each batch replaces the file list, the contributions and the result; stop at the second
    # batch's contributions, after its rows were landed and its file list was written.
    monkeypatch.setattr(storage, "replace_table", _FailOnce(storage.replace_table, fail_at=5))
    with pytest.raises(Exception, match="stopped for the test"):
        shop_counts_stream.maintain_shop_counts(spark, _stream(spark, work, "license_cells"), lookup, state)
    monkeypatch.undo()
    out = shop_counts_stream.maintain_shop_counts(spark, _stream(spark, work, "license_cells"), lookup, state)
    assert rows_of_spark(out) == rows_of_spark(shops.shop_counts_job(spark, odd_dir))


def test_upsert_survives_a_stop_mid_batch(spark, sf_small, monkeypatch):
    from regionpanel import storage

    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _land_in_chunks(load(spark, sf_small, "revenue_monthly"), work, "revenue_monthly", 3, seed=18)
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    monkeypatch.setattr(storage, "commit_version", _FailOnce(storage.commit_version, fail_at=2))
    with pytest.raises(Exception, match="stopped for the test"):
        upserts.upsert_stream(spark, _stream(spark, work, "revenue_monthly"), "revenue_monthly",
                              f"{state}/table", f"{state}/checkpoint")
    monkeypatch.undo()
    out = upserts.upsert_stream(spark, _stream(spark, work, "revenue_monthly"), "revenue_monthly",
                                f"{state}/table", f"{state}/checkpoint")
    assert_same_rows(out, duck(sf_small), upserts.REVENUE_MONTH_UPSERT_SQL)


def test_table_stored_as_part_files(spark, sf_small, tmp_path):
    sales = spark.read.parquet(f"{sf_small}/revenue_monthly.parquet")
    landed = str(tmp_path / "landed")
    first, second = sales.where("year < 2020"), sales.where("year >= 2020")
    first.repartition(3).write.parquet(f"{landed}/revenue_monthly.parquet")
    run = lambda: upserts.upsert_stream(
        spark, file_stream(spark, landed, "revenue_monthly"), "revenue_monthly", str(tmp_path / "table"), str(tmp_path / "checkpoint"))
    keys = ["county", "year", "month"]
    assert run().count() == first.select(*keys).distinct().count()
    second.coalesce(1).write.mode("append").parquet(f"{landed}/revenue_monthly.parquet")
    assert run().count() == sales.select(*keys).distinct().count()
