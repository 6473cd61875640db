"""Load files read by path: exact line numbers, each file once, errors for unusable ones."""

import pytest

from rivulet.model import PRODUCTS
from rivulet.plans import csv_folder
from rivulet.sources import csv_text

HEADER = "product_id,name,category,price,stock\n"


def test_lines_are_numbered_across_splits(spark, tmp_path):
    texts = {"products-1.csv": "".join(f"{i},{'x' * (i % 40)}\n" for i in range(1, 3000)), "products-2.csv": "1,a\r\n\r\n3,b"}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = csv_text.read_csv_lines(spark, str(tmp_path))
        got = {(r.file, r.line_no): r.line for r in lines.collect()}
        assert lines.rdd.getNumPartitions() > 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == {(n, i): line for n, text in texts.items() for i, line in enumerate(text.splitlines(), 1)}


def test_later_runs_land_only_new_files(spark, tmp_path):
    files, out = tmp_path / "files", str(tmp_path / "out")
    files.mkdir()
    (files / "products-1.csv").write_text(HEADER + "1,a,c,1.5,2\n1,a,c,1.5,2\n\n2,b,c,x,2\n")
    (files / "products-2.csv").write_text(HEADER)
    (files / "notes-1.csv").write_text("not a load file\n")
    assert csv_folder.land_new_files(spark, str(files), out) == 2
    assert csv_folder.land_new_files(spark, str(files), out) == 0
    (files / "orders-1.csv").write_text("")
    with pytest.raises(csv_text.EmptyInputError, match="orders-1"):
        csv_folder.land_new_files(spark, str(files), out)
    (files / "orders-1.csv").write_text("total_amount,order_id,customer_id,order_date\n2.5,1,1,2024-01-01\n")
    assert csv_folder.land_new_files(spark, str(files), out) == 1
    assert csv_folder.landed_rows(spark, out, PRODUCTS).count() == 3
    report = {tuple(r) for r in csv_folder.file_report(spark, out).collect()}
    assert report == {("products-1.csv", "products", 3, 1), ("products-2.csv", "products", 0, 0), ("orders-1.csv", "orders", 1, 0)}
