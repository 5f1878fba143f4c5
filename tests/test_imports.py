"""CSV imports keep every value, and set aside records that don't fit."""

from __future__ import annotations

from churnforge.plans.imports import import_subscribers
from churnforge.session import new_output_dir
from churnforge.sources.tables import SUBSCRIBERS_SCHEMA, read_csv, read_table, write_csv


def test_export_and_import_keep_every_row(spark, odd_dir):
    subscribers = read_table(spark, odd_dir, "subscribers")
    export = new_output_dir(spark, "export")
    write_csv(subscribers, export)
    found = import_subscribers(spark, export)
    assert found.columns == subscribers.columns
    assert found.count() == subscribers.count() > 0
    assert found.exceptAll(subscribers).isEmpty() and subscribers.exceptAll(found).isEmpty()


def test_awkward_texts_survive(spark, tmp_path):
    # Made-up texts with everything that has a meaning in CSV.
    texts = ["", " ", "\t x ", 'say "hi", twice', '"', '""', "back\\slash\\", '\\"', "two\nlines", "two\r\nlines", "a\rb", "#x", "null",
             "ünï ✓ 漢字", ",", None]
    rows = [(text, n, n / 3, text) for n, text in enumerate(texts)]
    schema = "first string, number bigint, share double, last string"
    made = spark.createDataFrame(rows, schema)
    write_csv(made.coalesce(1), f"{tmp_path}/csv")
    found = read_csv(spark, f"{tmp_path}/csv", made.schema).orderBy("number").collect()
    assert [tuple(row) for row in found] == [(*row, None) for row in rows]


def test_records_that_do_not_fit_are_set_aside(spark, tmp_path):
    names = SUBSCRIBERS_SCHEMA.fieldNames()
    # Made-up records: the second has a word for a number, the third too few fields.
    good = ["A-1"] + ["" if name != "tenure" else "7" for name in names[1:]]
    wrong = ["A-2"] + ["" if name != "tenure" else "seven" for name in names[1:]]
    path = tmp_path / "records.csv"
    path.write_text("\n".join([",".join(names), ",".join(good), ",".join(wrong), "A-3,Male"]) + "\n")
    assert [(r.customer_id, r.tenure, r.gender) for r in import_subscribers(spark, str(path)).collect()] == [("A-1", 7, None)]
    aside = read_csv(spark, str(path), SUBSCRIBERS_SCHEMA).collect()
    assert [(r.raw_record or "").strip() for r in aside] == ["", ",".join(wrong), "A-3,Male"]
