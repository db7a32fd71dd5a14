"""Reading a folder of real CSV files into the landing tables."""

import tempfile
from pathlib import Path

from modelyard.sources.landing import file_header_check, read_csv_landing, source_file_identities
from modelyard.spec import REQUIRED_RAW_COLUMNS

HEADER = ",".join(REQUIRED_RAW_COLUMNS)
REORDERED = HEADER.replace("MonthlyCharges,TotalCharges", "TotalCharges,MonthlyCharges")


def test_csv_folder_maps_fields_by_name(spark):
    root = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    # Made-up customer lines for the test: a blank total, an empty field and padded text.
    (root / "a.csv").write_text(
        HEADER + "\n"
        "C1,0,0,Month-to-month,DSL,Mailed check,No,Yes,29.85, ,No\n"
        "C2 ,1,12, ONE YEAR,Fiber optic,Electronic check,Yes,No,80.0,960.5,\n"
    )
    (root / "b.csv").write_text(REORDERED + "\nC3,0,5,Two year,No,Mailed check,No,No,100.25,20.05,Yes\n")
    (root / "header_only.csv").write_text(HEADER + "\n")
    (root / "empty.csv").write_text("")
    landed, rows = read_csv_landing(spark, str(root), "prod", "training")
    files = {Path(r["file_path"]).name: r for r in landed.collect()}
    assert set(files) == {"a.csv", "b.csv", "header_only.csv", "empty.csv"}
    assert files["empty.csv"]["header"] is None and files["b.csv"]["header"] == REORDERED
    got = {r["customerID"]: r for r in rows.collect()}
    assert set(got) == {"C1", "C2 ", "C3"}
    assert got["C1"]["TotalCharges"] == " " and got["C2 "]["Churn"] is None
    assert got["C2 "]["Contract"] == " ONE YEAR"
    assert (got["C3"]["MonthlyCharges"], got["C3"]["TotalCharges"]) == ("20.05", "100.25")
    counts = {Path(r["source_file"]).name: r["line_count"] for r in source_file_identities(landed, rows).collect()}
    assert counts == {"a.csv": 2, "b.csv": 1}
    checks = {Path(r["source_file"]).name: r for r in file_header_check(landed).collect()}
    assert checks["b.csv"]["reordered"] and checks["empty.csv"]["empty_file"]
    assert checks["empty.csv"]["missing_columns"] == sorted(REQUIRED_RAW_COLUMNS)


def test_quoted_and_plain_files_give_the_same_rows(spark):
    root = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    # Made-up lines for the test; the quoted id holds a comma.
    line = ["C1", "0", "3", "One year", "DSL", "Mailed check", "No", "Yes", "20.5", "61.5", "No"]
    (root / "plain.csv").write_text(f"{HEADER}\n{','.join(line)}\n")
    quoted = ",".join(f'"{x}"' for x in HEADER.split(","))
    (root / "quoted.csv").write_text(quoted + "\n" + ",".join(f'"{x}"' for x in line) + "\n" + ",".join(['"C,2"', *line[1:]]) + "\n")
    landed, rows = read_csv_landing(spark, str(root), "prod", "training")
    got = sorted(tuple(r)[1:] for r in rows.collect())
    assert got == [("C,2", *line[1:]), tuple(line), tuple(line)]
    assert {r["header"] for r in landed.collect()} == {HEADER}
