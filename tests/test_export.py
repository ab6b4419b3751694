"""End-to-end CLI tests on a small dataset with manually computed expected output."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gradatlas.cli import main
from gradatlas.plans.export import STAGE_ID_COLUMNS
from tests.support import make_listing_html, packed, collect_tuples

HEADER = "inst_level,institution,degree_level,cipcode,grad_cohort,y1_ipeds_count,y5_ipeds_count"

# The schools and their counts are synthetic.
RELEASES = {
    "R2019Q1": f"""{HEADER}
I,00000400,05,00,0000,5,5
""",
    "R2020Q2": f"""{HEADER},y10_ipeds_count
I,00000100,05,00,0000,10,20,30
I,00000100,07,00,0000,3.9,,12abc
S,00000100,05,00,0000,900,900,900
I,00000100,05,52,0000,900,900,900
I,00000100,05,00,2001,900,900,900
I,00000200,05,00,0000,,,
I,00000300,05,00,0000,0,0,0
I,00000400,05,00,0000,7,7,7
I,00000500,05,00,0000,1,1,1
I,00000600,05,00,0000,1,1,1
I,00000700,05,00,0000,1,1,1
""",
    "R2021Q3": """\
institution,inst_level,grad_cohort,cipcode,degree_level,y10_ipeds_count,y5_ipeds_count,\
y1_ipeds_count,note
00000100,I,0000,00,05,99,99,99,revised
00000100,I,0000,00,17,1,1,2,new level
00000200,I,0000,00,05,0,0,0,still zero
00000300,I,0000,00,05,,,,
00000800,I,0000,00,05,0,0,4,tie
00000800,I,0000,00,05,0,0,4,tie
00000800,I,0000,00,05,0,0,0,tie
""",
    "R2022Q4": f"""{HEADER},y10_ipeds_count
I,00000200,05,00,0000,8,0,1
I,00000900,00,00,0000,-1,-1,-1
I,00001000,05,00,0000,2,2,2
""",
    "R2023Q1": f"""{HEADER},y10_ipeds_count
I,00000200,05,00,0000,1,0,0
""",
}

CROSSWALK = """OPEID,IPEDSMatch,Source
00000100,101,1
00000200,102,2
00000300,103,1
00000400,104,
00000500,105,5
00000700,107,1
00000800,108,1
00000900,109,1
00001000,,1
"""

LOCATIONS = """UNITID,NAME,STFIP,LAT,LON
101,Alpha College,01,34.700,-86.500
102,"Beta ""Tech"", North",08,40.010,-105.270
103,Gamma College,48,30.280,-97.730
104,Delta College,48,29.720,-95.340
105,Epsilon College,26,42.270,-83.740
108,Theta College,55,43.070,-89.400
109,,36,40.750,-73.980
"""

EXPECTED = """opeid,grad_count,date_release,degree_level,name,st,lat,lon
00000100,75,2020-04,00,Alpha College,01,34.700,-86.500
00000100,60,2020-04,05,Alpha College,01,34.700,-86.500
00000100,15,2020-04,07,Alpha College,01,34.700,-86.500
00000100,4,2021-07,00,Alpha College,01,34.700,-86.500
00000100,4,2021-07,17,Alpha College,01,34.700,-86.500
00000200,9,2020-04,00,"Beta ""Tech"", North",08,40.010,-105.270
00000200,9,2020-04,05,"Beta ""Tech"", North",08,40.010,-105.270
00000400,,2019-01,00,Delta College,48,29.720,-95.340
00000400,,2019-01,05,Delta College,48,29.720,-95.340
00000800,12,2021-07,00,Theta College,55,43.070,-89.400
00000800,4,2021-07,05,Theta College,55,43.070,-89.400
00000800,4,2021-07,05,Theta College,55,43.070,-89.400
00000800,4,2021-07,05,Theta College,55,43.070,-89.400
00000900,-3,2022-10,00,,36,40.750,-73.980
00000900,-3,2022-10,00,,36,40.750,-73.980
""".splitlines()


@pytest.fixture
def export(spark, tmp_path):
    """Return a callable that runs the export command against a site mirror in ``tmp_path``."""
    site = tmp_path / "mirror" / "site"
    for vintage, text in RELEASES.items():
        (site / vintage / "all").mkdir(parents=True)
        (site / vintage / "all" / "earnings_all.csv.gz").write_bytes(packed(text))
    (site / "index.html").write_text(
        make_listing_html("../", "R2020Q2/", *(f"{v}/" for v in RELEASES))
    )
    (tmp_path / "crosswalk.csv").write_text(CROSSWALK)
    (tmp_path / "locations.csv").write_text(LOCATIONS)

    inputs = [f"--{kind}={tmp_path}/{kind}.csv" for kind in ("crosswalk", "locations")]
    command = [
        "export",
        f"--mirror={site.parent}",
        *inputs,
        f"--output={tmp_path}/map.CSV",
    ]
    return lambda *options: main([*command, *options])


def assert_exported(*paths: Path):
    files = [
        path.read_bytes().decode().removesuffix("\r\n").split("\r\n") for path in paths
    ]
    assert {lines[0] for lines in files} == {EXPECTED[0]}
    assert sorted(line for lines in files for line in lines[1:]) == sorted(EXPECTED[1:])


def get_modification_times(directory: Path) -> dict:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


def test_single_file_export_overwrites_existing_file(export, tmp_path):
    (tmp_path / "map.CSV").write_text("stale\n" * 1000)
    assert export("--single-file", "--strict") == 0
    assert_exported(tmp_path / "map.CSV")


def test_export_is_idempotent(export, tmp_path, as_if_large):
    assert export() == export() == 0
    assert_exported(*(tmp_path / "map.CSV").glob("part-*"))


def test_overwriting_stages_requires_force(export, tmp_path):
    stages_dir = tmp_path / "stages"
    (stages_dir / "xwalk" / "_temporary").mkdir(parents=True)
    (stages_dir / "xwalk" / "part-0.parquet").write_text("left by a stopped run")
    mtimes_before = get_modification_times(tmp_path)
    assert export(f"--stages={stages_dir}") == 1
    assert get_modification_times(tmp_path) == mtimes_before

    assert export(f"--stages={stages_dir}", "--force") == 0
    assert_exported(*(tmp_path / "map.CSV").glob("part-*"))
    stage_tables = {
        stage: pq.read_table(sorted((stages_dir / stage).rglob("part-*")))
        for stage in STAGE_ID_COLUMNS
    }
    assert {partition.name for partition in stages_dir.glob("history/*/")} == {
        f"vintage={v}" for v in RELEASES
    }
    assert [stage_tables[stage].num_rows for stage in STAGE_ID_COLUMNS] == [
        23,
        20,
        9,
        7,
        8,
        8,
        15,
    ]
    sort_keys = collect_tuples(
        stage_tables["count_long"].select(["vintage", "institution", "degree_level"])
    )
    assert sort_keys == sorted(sort_keys)
    added_columns = {"vintage", "year", "quarter", "month", "unitid"}
    assert added_columns < set(stage_tables["first_count"].column_names)


# Each of these files is intentionally corrupted.
@pytest.mark.parametrize(
    ("path", "kind", "reason"),
    [
        ("mirror/index.html", "listing_pages", "no_table"),
        ("mirror/site/R2023Q1/all/earnings_all.csv.gz", "release_files", "bad_gzip"),
        ("locations.csv", "locations_files", "missing_column"),
    ],
)
def test_strict_mode_fails_on_invalid_input_and_reports_reason(
    export, tmp_path, capsys, path, kind, reason
):
    (tmp_path / path).write_text("Service unavailable")
    assert export("--strict") == 1
    assert reason in capsys.readouterr().err
    assert pq.read_table(tmp_path / "map.CSV.rejected" / kind)[
        "reason"
    ].to_pylist() == [reason]
    assert not (tmp_path / "map.CSV").exists()


@pytest.mark.parametrize(
    "command",
    [
        "export --tables=nowhere --output=map.txt",
        "export --mirror=nowhere --output=map.csv",
        "export --tables=nowhere --output=map.csv --file-template=all.csv.gz",
        "run release_diff --tables=nowhere --strict",
    ],
)
def test_invalid_options_fail_fast(command):
    with pytest.raises(SystemExit) as exc_info:
        main(command.split())
    assert exc_info.value.code == 2


def test_overwriting_history_requires_force(spark, small_tables, tmp_path):
    command = [
        "run",
        "release_history_load",
        f"--tables={small_tables}",
        f"--store={tmp_path}",
    ]
    assert main(command) == 0
    mtimes_before = get_modification_times(tmp_path)
    row_count = pq.read_table(tmp_path / "history").num_rows
    assert main(command) == 1
    assert get_modification_times(tmp_path) == mtimes_before
    assert main([*command, "--force", f"--output={tmp_path}/result"]) == 0
    assert pq.read_table(tmp_path / "result").num_rows == row_count


def test_list_command_prints_jobs_with_descriptions(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert any(line.startswith("expansion_table ") for line in lines)
    assert all(line.endswith(".") for line in lines)
