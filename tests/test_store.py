"""Tests for publishing tables through TableStore."""

from types import SimpleNamespace

import pyarrow as pa
import pytest

from linkmill import TableStore, create_views
from linkmill.sources import scratch
from linkmill.sources import store as store_module
from linkmill.sources.schemas import COMPANIES, LINKS
from tests.comparison import collect_sorted_rows
from tests.tables import make_arrow_table, company, frame


@pytest.fixture
def table(spark):
    return lambda *rows: scratch.literal_table(spark, rows, "key string, value int")


def test_failed_release_publishes_nothing(spark, store_dir, table):
    store = TableStore(spark, None, store_dir)
    store.publish("first", table(("a", 1)))
    with pytest.raises(ZeroDivisionError), store.release() as release:
        release.overwrite("first", table(("a", 2)))
        release.overwrite("second", table(("b", 1 // 0)))
    for reader in (store, TableStore(spark, None, store_dir)):
        assert reader.names() == ["first"]
        assert collect_sorted_rows(reader.read("first")) == [("a", 1)]


def test_stale_store_reads_its_snapshot_and_cannot_overwrite_newer_release(
    spark, store_dir, table
):
    TableStore(spark, None, store_dir).publish("t", table(("a", 1)))
    stale_store = TableStore(spark, None, store_dir)
    current_store = TableStore(spark, None, store_dir)
    current_store.publish(
        "t", current_store.read("t").selectExpr("key", "value + 1 AS value")
    )
    assert collect_sorted_rows(stale_store.read("t")) == [("a", 1)]
    with pytest.raises(store_module.ConcurrentPublishError):
        stale_store.publish("t", table(("a", 9)))
    assert collect_sorted_rows(TableStore(spark, None, store_dir).read("t")) == [
        ("a", 2)
    ]


def test_finds_latest_release_regardless_of_release_number(spark, store_dir):
    for release_number in range(1, 20):
        with TableStore(spark, None, store_dir).release() as release:
            release.set_note("number", release_number)
        assert TableStore(spark, None, store_dir).note("number") == release_number


@pytest.mark.parametrize(
    ("max_upserts", "max_folders", "folders"), [(9, 9, 7), (2, 9, 4), (9, 4, 1)]
)
def test_upserts_and_appends_apply_in_order_regardless_of_compaction(
    spark, store_dir, table, monkeypatch, max_upserts, max_folders, folders
):
    monkeypatch.setattr(store_module, "MAX_UPSERTS", max_upserts)
    monkeypatch.setattr(store_module, "MAX_FOLDERS", max_folders)
    store = TableStore(spark, None, store_dir)
    with store.release() as release:
        release.append(
            "t", table(("a", 1), ("a", 2), ("b", 1), ("c", 1), ("d", 2), (None, 1))
        )
        release.upsert(
            "t", table((None, 5), ("e", 2)), table(("a", 0), (None, 0)).select("key")
        )
        release.append("t", table(("a", 3)))
    with store.release() as release:
        release.upsert(
            "t",
            table(("b", 4)),
            table(("b", 0)).select("key"),
            table(("", 2)).select("value"),
        )
    assert collect_sorted_rows(store.read("t")) == [
        (None, 5),
        ("a", 3),
        ("b", 4),
        ("c", 1),
    ]
    assert (
        len({path.rpartition("/")[0] for path in store.read("t").inputFiles()})
        == folders
    )


def test_upserts_are_compacted_into_table_once_merge_cost_reaches_rewrite_cost(
    spark, store_dir, table, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_UPSERTS", 2)
    folder_counts = []
    with TableStore(spark, None, store_dir).release() as release:
        release.overwrite("t", table(*((key, 0) for key in "abcde")))
        for key in "abcd":
            release.upsert("t", table((key, 1)), table((key, 1)).select("key"))
            folder_counts.append(len(release.folders("t")))
        assert collect_sorted_rows(release.read("t")) == [
            ("a", 1),
            ("b", 1),
            ("c", 1),
            ("d", 1),
            ("e", 0),
        ]
    assert folder_counts == [2, 2, 2, 1]


def test_preserves_company_columns_not_in_schema(spark, data):
    companies = make_arrow_table(COMPANIES, [company("c", "Name")])
    data.land_arrow(COMPANIES, companies.append_column("owner", pa.array(["sales"])))
    store = TableStore(spark, data.path)
    create_views(store)
    assert collect_sorted_rows(spark.sql("SELECT id, owner FROM companies")) == [
        ("c", "sales")
    ]
    assert store.read_or_empty(LINKS).isEmpty()


def test_appends_rows_to_partitioned_input(spark, data):
    existing_df = frame(spark, COMPANIES, [company("a", "A", "Waco")])
    existing_df.write.partitionBy("city").parquet(f"{data.path}/{COMPANIES}.parquet")
    store = TableStore(spark, data.path)
    with store.release() as release:
        release.append(COMPANIES, frame(spark, COMPANIES, [company("b", "B", "Tyler")]))
    assert collect_sorted_rows(store.read(COMPANIES), "id", "city") == [
        ("a", "Waco"),
        ("b", "Tyler"),
    ]


def test_published_table_version_changes_when_underlying_input_changes(spark, data):
    data.land(COMPANIES, [company("a", "A")])
    store = TableStore(spark, data.path)
    with store.release() as release:
        release.append(COMPANIES, frame(spark, COMPANIES, [company("b", "B")]))
    version_before = store.version(COMPANIES)
    data.land(COMPANIES, [company("c", "C")])
    assert store.version(COMPANIES) != version_before


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
