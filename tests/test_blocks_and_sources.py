"""Single operators against reference SQL, and the file readers on small
hand-written landing files."""

import json
import os
import re

import pytest
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.plans import blocks, quality
from orderlake.plans.pipeline import stage_orders_frame
from orderlake.sources.files import read_order_documents, read_product_export
from tests.compare import assert_same, duck
from tests.conftest import data_dir

PAIRS = [
    (blocks.scan_parquet, blocks.SCAN_PARQUET_SQL),
    (blocks.scan_query, blocks.SCAN_QUERY_SQL),
    (blocks.scan_table, blocks.SCAN_TABLE_SQL),
    (blocks.sink_parquet, blocks.SINK_PARQUET_SQL),
    (blocks.sink_table_replace, blocks.SINK_TABLE_REPLACE_SQL),
    (blocks.sink_table_append, blocks.SINK_TABLE_APPEND_SQL),
    (blocks.project_rename, blocks.PROJECT_RENAME_SQL),
    (blocks.flatten_struct, blocks.FLATTEN_STRUCT_SQL),
    (blocks.payment_method_job, blocks.PAYMENT_METHOD_SQL),
    (blocks.delivery_flag_job, blocks.DELIVERY_FLAG_SQL),
    (blocks.join_left, blocks.JOIN_LEFT_SQL),
    (blocks.join_inner_cast_key, blocks.JOIN_INNER_CAST_KEY_SQL),
    (blocks.group_sum, blocks.GROUP_SUM_SQL),
    (blocks.group_by_expression, blocks.GROUP_BY_EXPRESSION_SQL),
    (blocks.parse_date, blocks.PARSE_DATE_SQL),
    (blocks.parse_date_strict, blocks.PARSE_DATE_STRICT_SQL),
    (blocks.format_date, blocks.FORMAT_DATE_SQL),
    (blocks.cast_date, blocks.CAST_DATE_SQL),
    (blocks.extract_year, blocks.EXTRACT_YEAR_SQL),
    (blocks.cast_int, blocks.CAST_INT_SQL),
    (blocks.cast_decimal, blocks.CAST_DECIMAL_SQL),
    (blocks.line_amount_job, blocks.LINE_AMOUNT_SQL),
    (blocks.check_types, blocks.CHECK_TYPES_SQL),
    (blocks.check_not_null, blocks.CHECK_NOT_NULL_SQL),
    (blocks.check_primary_key, blocks.CHECK_PRIMARY_KEY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("pair", PAIRS, ids=lambda p: p[0].__name__)
def test_block_matches_sql(spark, folder, pair):
    job, sql = pair
    path = data_dir(folder)
    assert_same(job(spark, path), duck(path), sql)


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_csv_export_keeps_doubled_quotes_commas_and_blanks(spark, scratch):
    # made-up catalogue lines for the test
    _write(f"{scratch}/p/a.csv", 'id,category,sub_category,product,price\n'
           '1,Toys ,Cars,"a ""b"", c",12.99\n" 7",Food - Snacks,Chips & Crisps,,\n')
    rows = read_product_export(spark, f"{scratch}/p").collect()
    assert rows[0].product == 'a "b", c' and rows[0].category == "Toys "
    assert rows[1].id == " 7" and rows[1].product is None and rows[1].price is None


def test_csv_export_with_reordered_header_fails(spark, scratch):
    _write(f"{scratch}/p/a.csv", "category,id,sub_category,product,price\nToys,1,Cars,Car,1.00\n")
    with pytest.raises(Exception):
        read_product_export(spark, f"{scratch}/p").collect()


def test_json_documents_without_card_field_are_cash(spark, scratch):
    # made-up order documents for the test
    docs = [{"id": 1, "customer_id": 5, "order_date": "3/7/2024", "delivery_date": None,
             "product": {"product_id": 2, "quantity": 3}},
            {"id": 2, "customer_id": 6, "order_date": "03/07/2024", "delivery_date": "2/30/2024", "product": None}]
    _write(f"{scratch}/o/a.json", "\n".join(json.dumps(d) for d in docs) + "\n")
    raw = read_order_documents(spark, f"{scratch}/o").withColumn("received_at", F.current_timestamp()).withColumn(
        "source_file", F.lit("a.json"))
    rows = {r.id: r for r in stage_orders_frame(raw, None).collect()}
    assert {r.cash_or_card for r in rows.values()} == {"cash"}
    assert str(rows[1].order_date) == str(rows[2].order_date) == "2024-03-07"
    assert rows[1].is_delivered == 0 and rows[2].is_delivered == 1 and rows[2].delivery_date is None
    assert rows[2].product_id is None and rows[2].quantity_product is None


def test_multi_line_json_array_and_truncated_file(spark, scratch):
    doc = {"id": 9, "customer_id": 1, "credit_card": "", "order_date": "12/31/2024", "delivery_date": "",
           "product": {"product_id": 7, "quantity": 1}}
    _write(f"{scratch}/m/a.json", json.dumps([doc, dict(doc, id=10)], indent=2))
    got = read_order_documents(spark, f"{scratch}/m", multi_line=True).collect()
    assert sorted(r.id for r in got) == [9, 10]
    _write(f"{scratch}/t/a.json", json.dumps(doc)[:-10] + "\n")
    with pytest.raises(Exception):
        read_order_documents(spark, f"{scratch}/t").collect()


def test_declared_schema_reads_card_numbers_as_text(spark, scratch):
    _write(f"{scratch}/n/a.json", '{"id": 1, "credit_card": 4000000000000001}\n')
    row = read_order_documents(spark, f"{scratch}/n").first()
    assert row.credit_card == "4000000000000001"
    assert [f.name for f in schemas.ORDER_DOCUMENT.fields] == [
        "id", "customer_id", "credit_card", "order_date", "delivery_date", "product"]


def test_columns_of_an_empty_table_are_profiled(spark):
    empty = spark.createDataFrame([], "id bigint, name string")
    rows = {tuple(r) for r in quality.column_null_profile({"people": empty}).collect()}
    assert rows == {("people", "id", 0, 0, 0, 0), ("people", "name", 0, 0, 0, 0)}


def test_columns_are_profiled_one_at_a_time(spark, scratch, capsys):
    rows = [(1, "", (1, None)), (2, "x", None), (2, None, (None, None))]
    spark.createDataFrame(rows, "id bigint, name string, pair struct<a: int, b: int>").write.parquet(f"{scratch}/people")
    profile = quality.column_null_profile({"people": spark.read.parquet(f"{scratch}/people")})
    profile.explain()
    read = re.findall(r"ReadSchema: struct<(\w+):", capsys.readouterr().out)
    assert sorted(read) == ["id", "name", "pair"]
    assert {tuple(r) for r in profile.collect()} == {("people", "id", 3, 0, 0, 2), ("people", "name", 3, 1, 1, 2), ("people", "pair", 3, 1, 0, 2)}
