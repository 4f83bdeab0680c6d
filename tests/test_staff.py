import os

from quarry.plans.staff import (
    CSV_HEADER,
    import_drop,
    load_new_files,
    loaded_employees,
    parse_delimited,
    parse_json_lines,
    record_conflicts,
)


def lines(spark, rows):
    return spark.createDataFrame(
        [("f.csv", i + 1, r) for i, r in enumerate(rows)], "path string, line_no int, line string"
    )


def test_parse_delimited_keeps_valid_lines_and_quarantines_the_rest(spark):
    rows = [
        CSV_HEADER, "1,Ann,Engineer,PA,PC", "", "2, Bob ,Sales,pa,", CSV_HEADER, "x12,Cy,Ops,NY,MAC",
        "12.0,Di,Ops,NY,MAC", "3,Ed,VP, Sales,NJ,Linux", "4,Fay,Ops", "99999999999999999999,Gil,Ops,NY,PC",
        "5,Zoë,Ops,NY,A",
    ]
    good, bad = parse_delimited(lines(spark, rows), [CSV_HEADER])
    assert sorted(tuple(r) for r in good.collect()) == [
        (1, "Ann", "Engineer", "PA", "PC"), (2, " Bob ", "Sales", "pa", ""), (5, "Zoë", "Ops", "NY", "A"),
    ]
    assert sorted(r.line_no for r in bad.collect()) == [6, 7, 8, 9, 10]


def test_parse_json_lines(spark):
    rows = [
        '{"EmployeeID": 7, "FirstName": "Ann", "Title": "Ops", "State": "PA", "Laptop": null}',
        '{"EmployeeID": "8", "FirstName": "Bo\\u00e9", "State": "NY"}',
        '{"EmployeeID": 12.0, "FirstName": "Cy", "Title": "Ops", "State": "NY", "Laptop": "PC"}',
        'not json', '', '[1, 2]',
    ]
    df = spark.createDataFrame([("f.json", i + 1, r) for i, r in enumerate(rows)], "path string, line_no int, line string")
    good, bad = parse_json_lines(df)
    assert good.columns == ["EmployeeID", "FirstName", "Laptop", "State", "Title"]
    got = sorted((tuple(r) for r in good.collect()), key=str)
    assert got == sorted(
        [(7, "Ann", None, "PA", "Ops"), (8, "Boé", None, "NY", None), (None, "Cy", "PC", "NY", "Ops")], key=str
    )
    assert sorted(r.line_no for r in bad.collect()) == [4, 6]


def test_json_lines_of_a_drop_by_their_own_top_level_number(spark):
    rows = [
        '\t{"EmployeeID": 1}', '{"EmployeeID":8,"x":{"EmployeeID":-5}}', '{"EmployeeID":-5}', '{"EmployeeID":-0}', '{"EmployeeID":"-5"}',
        "   ", "", '{"EmployeeID": 2} {"EmployeeID": 3}', '{"FirstName": "Ann"}',
    ]
    df = spark.createDataFrame([("f.json", i + 1, r) for i, r in enumerate(rows)], "path string, line_no long, line string")
    loaded = import_drop(df, "drop_of_json").collect()
    assert sorted((r.line_no, r.EmployeeID) for r in loaded) == [(1, 1), (2, 8)]
    bad = spark.table("quarry_jobs.drop_of_json_quarantine").collect()
    assert sorted(r.line_no for r in bad) == [3, 4, 5, 6, 8, 9]


def test_record_conflicts(spark):
    df = spark.createDataFrame(
        [(1, "A", "T", "PA", "PC"), (1, "A", "T", "PA", "PC"), (2, "B", "T", "PA", "PC"), (2, "B", "T", "PA", "A"),
         (3, "C", "T", "PA", "PC")],
        "EmployeeID long, FirstName string, Title string, State string, Laptop string",
    )
    assert [tuple(r) for r in record_conflicts(df).collect()] == [(2, 2, 2, 2)]


def test_folder_import_reads_its_external_table(spark, tmp_path):
    from quarry.plans.staff import import_csv_folder

    for folder, name in (("one", "Ann"), ("two", "Bob")):
        (tmp_path / folder / "day").mkdir(parents=True)
        (tmp_path / folder / "day" / "a.csv").write_text(f"{CSV_HEADER}\n1,{name},Ops,PA,PC\r\n\nx,Cy,Ops,NY,A\n")
        rows = import_csv_folder(spark, str(tmp_path / folder), "folder_employees").collect()
        assert [tuple(r) for r in rows] == [(1, name, "Ops", "PA", "PC\r")]
        (bad,) = spark.table("quarry_jobs.folder_employees_quarantine").collect()
        assert (bad.path.endswith(f"{folder}/day/a.csv"), bad.line_no, bad.line) == (True, 4, "x,Cy,Ops,NY,A")
    (tmp_path / "two" / "b.csv").write_text("2,Di,Ops,NJ,PC")
    assert import_csv_folder(spark, str(tmp_path / "two"), "folder_employees").count() == 2


def test_only_new_files_of_a_folder_are_loaded(spark, tmp_path):
    folder, table, seen = tmp_path / "in", str(tmp_path / "table"), str(tmp_path / "seen")
    folder.mkdir()
    (folder / "a.csv").write_text(f"{CSV_HEADER}\n1,Ann,Ops,PA,PC\nx,Bob,Ops,PA,PC\n")
    load_new_files(spark, str(folder), table, seen)
    (folder / "b.json").write_text('{"EmployeeID": 2, "FirstName": "Cy"}\n')
    os.utime(folder / "b.json", (1, 1))  # older than the files already loaded
    for _ in range(2):
        load_new_files(spark, str(folder), table, seen)
        rows = sorted((r.run, r.path.rsplit("/")[-1], r.line_no, r.EmployeeID) for r in loaded_employees(spark, table).collect())
        assert rows == [(1, "a.csv", 2, 1), (2, "b.json", 1, 2)]
    (bad,) = spark.read.parquet(f"{table}/quarantine").collect()
    assert (bad.run, bad.line_no, bad.reason) == (1, 3, "employee id")
