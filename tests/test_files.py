"""File readers: header binding by name, missing tokens, wrong headers and missing files."""

import pytest

from tabaudit.plans.census import DELIVERED_FIELDS
from tabaudit.sources.files import read_census_csv, read_positional

NAMES = [d for d, _, _ in DELIVERED_FIELDS]


def _row(values: dict) -> str:
    return ",".join(values[n] for n in NAMES)


def test_binds_by_name_in_any_order(spark, tmp_path):
    # A made-up delivered file whose header lists the fields in reverse order.
    order = list(reversed(NAMES))
    values = {n: "1" for n in NAMES}
    values.update({"workclass": "?", "gender": "Female", "income": ">50K", "native-country": " Spaced"})
    path = tmp_path / "a.csv"
    path.write_text(",".join(order) + "\n" + ",".join(values[n] for n in order) + "\n")
    row = read_census_csv(spark, str(path), DELIVERED_FIELDS).collect()[0]
    assert row.sex == "Female" and row.income == ">50K" and row.workclass is None
    assert row.native_country == " Spaced" and row.age == 1.0 and row.education_num == 1.0


def test_files_keep_their_own_order_and_unknown_numbers_are_null(spark, tmp_path):
    # Two made-up deliveries with different column orders.
    folder = tmp_path / "two files"
    folder.mkdir()
    for name, order, age in (("a", NAMES, "?"), ("b", list(reversed(NAMES)), " 41")):
        values = {n: "1" for n in NAMES} | {"age": age, "race": f"race {name}", "gender": f"gender {name}"}
        (folder / f"{name}.csv").write_text(("\ufeff" if name == "a" else "") + ",".join(order) + "\r\n" + ",".join(values[n] for n in order) + "\r\n")
    rows = read_census_csv(spark, str(folder), DELIVERED_FIELDS).collect()
    assert sorted((r.race, r.sex, r.age, r.income) for r in rows if r.age) == [("race b", "gender b", 41.0, "1")]
    assert [(r.race, r.sex, r.fnlwgt) for r in rows if r.age is None] == [("race a", "gender a", 1.0)]


def test_text_in_a_number_stops_the_read(spark, tmp_path):
    path = tmp_path / "d.csv"
    path.write_text(",".join(NAMES) + "\n" + ",".join("x" for _ in NAMES) + "\n")
    with pytest.raises(Exception, match="not a number"):
        read_census_csv(spark, str(path), DELIVERED_FIELDS).collect()


def test_wrong_header_and_missing_file(spark, tmp_path):
    bad = tmp_path / "b.csv"
    bad.write_text("age,name\n1,x\n")
    with pytest.raises(ValueError):
        read_census_csv(spark, str(bad), DELIVERED_FIELDS)
    with pytest.raises(Exception):
        read_census_csv(spark, str(tmp_path / "missing.csv"), DELIVERED_FIELDS)


def test_positional_fields(spark, tmp_path):
    path = tmp_path / "c.data"
    path.write_text("1, x, ?\r\n# comment\n\n2, y, z\n")
    rows = read_positional(spark, str(path), [0, 2], ["a", "c"]).collect()
    assert [(r.a, r.c) for r in rows] == [("1", None), ("2", "z")]
