"""Tests for the catalog tables and data files written by the layer jobs."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from churnlake.errors import LakeError
from churnlake.incremental import compaction, merge
from churnlake.operators.curation import has_contract, to_curated
from churnlake.plans import layers, queries
from churnlake.plans.lake import LAYER_TABLES, Lake
from churnlake.sources.catalog import TableLoad
from churnlake.sources.delimited import TextFiles
from tests.odd_data import HEADER_LINE, EDGE_CASE_CONTRACTS, PARTITION_UNSAFE_CONTRACTS
from tests.support import (
    make_customer,
    get_data_file_mtimes,
    inject_task_failure,
    make_gold_df,
    make_raw_df,
    collect_sorted_rows,
    source_file,
    run_sql_to_pandas,
    update,
    make_updates_df,
)

MIXED_VALIDITY_RECORDS = [
    make_customer("A", contract="One year"),
    make_customer("B", contract="Two year"),
    make_customer(None),
]


def load_landing_records(lake, folder, records):
    layers.load_workload(
        lake, source_file(folder / "source" / "customers.data", records)
    )
    return layers.load_landing(lake)[0]


def list_table_names(lake, layer):
    return {
        table.name for table in lake.spark.catalog.listTables(lake.database(layer).name)
    }


def test_each_layer_has_its_own_database_and_file_format(lake, tmp_path):
    load_landing_records(lake, tmp_path, MIXED_VALIDITY_RECORDS[:1])
    layers.load_curated(lake)
    layers.load_functional(lake)

    root = tmp_path / "base" / "tester" / "datalake"
    (text_file,) = get_data_file_mtimes(
        str(root / f"{lake.env}_workload" / "customers")
    )
    assert text_file.read_text().splitlines() == [
        HEADER_LINE,
        "|".join(MIXED_VALIDITY_RECORDS[0]),
    ]
    (avro_file,) = get_data_file_mtimes(
        str(root / f"{lake.env}_landing" / "customers" / "contract=One year")
    )
    assert (
        avro_file.read_bytes().startswith(b"Obj\x01")
        and b"snappy" in avro_file.read_bytes()
    )
    for layer, name in (("curated", "customers"), ("functional", "master_churn")):
        (parquet_file,) = get_data_file_mtimes(
            str(root / f"{lake.env}_{layer}" / name / "contract=One year")
        )
        assert (
            pq.read_metadata(parquet_file).row_group(0).column(0).compression
            == "SNAPPY"
        )
        assert lake.spark.table(f"{lake.env}_{layer}.{name}").count() == 1


def test_byte_order_mark_in_first_value_is_preserved(lake, tmp_path):
    id_with_bom = "\N{BYTE ORDER MARK}A"
    assert collect_sorted_rows(
        load_landing_records(lake, tmp_path, [make_customer(id_with_bom)]).read(),
        "customerid",
    ) == [(id_with_bom,)]


def test_reload_rebuilds_raw_layers_but_keeps_other_curated_tables_and_gold_partitions(
    lake, tmp_path
):
    load_landing_records(lake, tmp_path, MIXED_VALIDITY_RECORDS)
    layers.load_curated(lake)
    layers.load_functional(lake)
    for layer in ("workload", "landing", "curated"):
        lake.table(layer, "other").replace(lake.spark.range(1))

    landing = load_landing_records(
        lake, tmp_path, [make_customer("C", contract="One year")]
    )
    (curated,) = layers.load_curated(lake)
    features = layers.load_functional(lake)

    assert (
        list_table_names(lake, "workload")
        == list_table_names(lake, "landing")
        == {"customers"}
    )
    assert list_table_names(lake, "curated") == {"customers", "other"}
    assert (
        list(landing.partition_folders())
        == list(curated.partition_folders())
        == ["One year"]
    )
    assert collect_sorted_rows(features.read(), "customerid") == [("B",), ("C",)]


def test_invalid_source_leaves_layer_unchanged(lake, tmp_path):
    load_landing_records(lake, tmp_path, MIXED_VALIDITY_RECORDS)
    with pytest.raises(AnalysisException):
        layers.load_workload(lake, TextFiles(str(tmp_path / "mistyped")))
    with pytest.raises(LakeError, match="inside the workload layer"):
        layers.load_workload(lake, TextFiles(lake.table("workload").location))
    with pytest.raises(LakeError, match="from itself"):
        layers.load_landing(lake, "landing")
    assert (
        lake.table("workload").read().count()
        == lake.table("landing").read().count()
        == 3
    )


@pytest.mark.parametrize("step", ["create", "recreate"])
def test_rejects_database_name_collision_with_another_lake(lake, tmp_path, step):
    lake.database("workload").create()
    conflicting_lake = Lake(
        lake.spark, lake.env.upper(), "someone_else", str(tmp_path / "base")
    )
    with pytest.raises(LakeError, match="lies at"):
        getattr(conflicting_lake.database("workload"), step)()


def test_rejects_path_traversal_in_names(spark, lake, tmp_path):
    with pytest.raises(ValueError):
        Lake(spark, "../other", "tester", str(tmp_path))
    with pytest.raises(ValueError):
        lake.table("curated", "../other")


def test_load_curated_applies_transform_partitioning_and_validate_flag_per_table(
    lake, tmp_path
):
    load_landing_records(lake, tmp_path, MIXED_VALIDITY_RECORDS)
    lake.table("landing", "calls").replace(lake.spark.range(2))
    calls_config = layers.CuratedTableConfig(
        "calls", ["id"], lambda df, validate: df.withColumn("on", F.lit(validate))
    )
    tables = layers.load_curated(
        lake, validate=False, tables=[calls_config, *layers.CURATED_TABLES]
    )
    assert collect_sorted_rows(tables[0].read(), "id", "on") == [(0, False), (1, False)]
    assert set(tables[0].partition_folders()) == {"0", "1"}
    assert tables[1].read().count() == len(MIXED_VALIDITY_RECORDS)


def test_reloading_selected_contracts_leaves_other_partitions_unchanged(lake):
    contracts = ["One year", "Two year", "one year", None]
    df = make_gold_df(lake.spark, [{"contract": contract} for contract in contracts])
    table = layers.write_functional(lake, df)
    assert table.read().count() == 4
    before = get_data_file_mtimes(table.location)

    new_rows = [{"customerid": "new", "contract": c} for c in ("One year", "one year")]
    layers.write_functional(
        lake, make_gold_df(lake.spark, new_rows), ["One year", "Two year"]
    )

    changed = before.items() ^ get_data_file_mtimes(table.location).items()
    assert {path.parent.name for path, _ in changed} == {"contract=One year"}
    assert dict(collect_sorted_rows(table.read(), "contract", "customerid")) == {
        **dict.fromkeys(contracts, "A"),
        "One year": "new",
    }


def test_repair_registers_partitions_without_rewriting_files(lake):
    table = layers.ensure_functional_table(lake)
    df = make_gold_df(
        lake.spark, [{"contract": contract} for contract in EDGE_CASE_CONTRACTS]
    )
    df.write.partitionBy("contract").parquet(table.location, mode="append")
    mtimes = get_data_file_mtimes(table.location)
    assert table.read().count() == 0
    table.repair()
    table.repair()
    assert set(table.partition_folders()) == {
        contract or None for contract in EDGE_CASE_CONTRACTS
    }
    assert table.read().count() == len(EDGE_CASE_CONTRACTS)
    assert get_data_file_mtimes(table.location) == mtimes


def test_contract_filter_prunes_other_partitions(lake):
    table = layers.write_curated(
        lake, to_curated(make_raw_df(lake.spark, MIXED_VALIDITY_RECORDS))
    )
    for path in get_data_file_mtimes(f"{table.location}/contract=Two year"):
        Path(path).write_text("unreadable")
    assert collect_sorted_rows(
        table.read().where(has_contract(["One year"])), "customerid"
    ) == [("A",)]
    assert (
        collect_sorted_rows(table.read().where(has_contract(["No such contract"])))
        == []
    )


def test_partition_unsafe_contracts_round_trip(spark, lake, tmp_path):
    contracts = {
        str(n): value
        for n, value in enumerate([*PARTITION_UNSAFE_CONTRACTS, None, "One year"])
    }
    load_landing_records(
        lake,
        tmp_path,
        [
            make_customer(customer_id, contract=value)
            for customer_id, value in contracts.items()
        ],
    )
    (curated,), features = layers.load_curated(lake), layers.load_functional(lake)
    for layer in LAYER_TABLES:
        assert (
            dict(
                collect_sorted_rows(lake.table(layer).read(), "customerid", "contract")
            )
            == contracts
        )

    contracts["1"] = contracts["0"]
    updates = make_updates_df(
        spark, [update(1, "1", None, "2025-01-01", contract=contracts["0"])]
    )
    merge.upsert_curated(curated, updates)
    merge.refresh_gold(features, updates)
    compaction.compact(features)
    for table in (curated, features):
        assert sorted(
            collect_sorted_rows(table.read(), "customerid", "contract")
        ) == list(contracts.items())

    for path in get_data_file_mtimes(features.partition_folders()["One year"]):
        Path(path).write_text("unreadable")
    selected_contracts = [contracts["0"]]
    for df in (
        features.scan(selected_contracts),
        features.read().where(has_contract(selected_contracts)),
    ):
        assert collect_sorted_rows(df, "customerid") == [("0",), ("1",)]


def test_failed_reload_preserves_existing_table(lake, tmp_path):
    landing, (curated,) = load_landing_records(
        lake, tmp_path, MIXED_VALIDITY_RECORDS
    ), layers.load_curated(lake)
    with pytest.raises(Exception, match="stopped for the test"):
        layers.write_curated(lake, inject_task_failure(curated.read()))
    with pytest.raises(Exception, match="stopped for the test"):
        lake.database("landing").rebuild(
            {"customers": TableLoad(inject_task_failure(curated.read()))}
        )
    assert (landing.read().count(), curated.read().count()) == (3, 2)

    before = sorted(curated.partition_folders().values())
    layers.write_curated(lake, curated.read().limit(1))
    assert curated.read().count() == 1 and curated.superseded_folders() == before


def test_preview_returns_five_rows_from_each_layer(spark, odd_dir, empty_dir):
    all_layers_pdf = run_sql_to_pandas(
        odd_dir,
        """SELECT unnest(['workload', 'landing']), customerid, gender, churn FROM customers_raw
        UNION ALL SELECT 'curated', customerid, gender, churn FROM valid_customers
        UNION ALL SELECT 'functional', customerid, NULL, NULL FROM valid_customers""",
    )
    preview_rows = collect_sorted_rows(queries.layer_preview(spark, odd_dir))
    assert list(Counter(layer for layer, *_ in preview_rows).values()) == [5] * 4
    assert Counter(preview_rows) <= Counter(
        all_layers_pdf.itertuples(index=False, name=None)
    )
    assert queries.layer_preview(spark, empty_dir).isEmpty()
