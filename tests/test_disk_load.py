"""Loading loose files through the command line. The damaged ones are made up for the tests."""

import gzip
import tracemalloc

import pyarrow.parquet as pq

from gradatlas.cli import main
from gradatlas.runtime.session import settings
from gradatlas.sources.csv_payloads import check_file, with_validation_results
from gradatlas.sources.mirror import read_lookup_files, read_mirrored_releases
from tests.support import assert_rows_equal, packed, collect_tuples

FILES = {
    "a 100%.csv.gz": (packed('ID,Note\r\n007,"é\r\nb"\r\n007,\r\n'), "ok", 2, 1, 9),
    "plain.csv": (b"extra,id\n x ,1\n", "ok", 1, 0, 4),
    "header.csv": (b"id\n", "ok", 0, 0, 0),
    "empty.csv.gz": (b"", "no_content", 0, 0, 0),
    "cut.csv.gz": (packed("id\n1\n")[:-2], "bad_gzip", 0, 0, 0),
    "ragged.csv": (b"id,lost\n1,2\n3\n", "ragged", 0, 0, 0),
}


def test_load_reports_every_file_and_overwrites_tables_only_with_force(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name, (content, *_) in FILES.items():
        (tmp_path / "in" / name).write_bytes(content)
    command = ["load", f"--releases={tmp_path}/in", f"--store={tmp_path}/out"]
    assert (
        main([*command, "--strict"]) == 1
        and not (tmp_path / "out" / "releases").exists()
    )
    assert [main(command), main(command), main([*command, "--force"])] == [0, 1, 0]

    report = collect_tuples(
        pq.read_table(tmp_path / "out" / "report").drop(["table", "file_id"])
    )
    assert {path.rpartition("/")[2]: tuple(rest) for path, *rest in report} == {
        name: expected[1:] for name, expected in FILES.items()
    }
    releases = pq.read_table(
        tmp_path / "out" / "releases", columns=["id", "note", "extra"]
    )
    assert_rows_equal(
        releases, [("007", "é\nb", None), ("007", "", None), ("1", None, " x ")]
    )
    reasons = pq.read_table(tmp_path / "out" / "rejected" / "files", columns=["reason"])
    assert_rows_equal(reasons, [("no_content",), ("bad_gzip",), ("ragged",)])


def test_file_over_2gb_is_referenced_by_path_instead_of_inlined(spark, tmp_path):
    with open(tmp_path / "sparse.csv.gz", "wb") as sparse_file:
        sparse_file.write(b"not gzip")
        sparse_file.truncate(3 << 30)
    lookups_df = read_lookup_files(spark, {"locations": str(tmp_path)})
    for files_df in (read_mirrored_releases(spark, str(tmp_path)), lookups_df):
        assert_rows_equal(
            with_validation_results(files_df).select("status"), [("bad_gzip",)]
        )


def test_validating_file_on_disk_has_low_peak_memory(tmp_path):
    path = tmp_path / "long.csv.gz"
    path.write_bytes(
        gzip.compress(b"a,b\n" + (b"x" * 998 + b",\n") * 40_000, compresslevel=0)
    )
    tracemalloc.start()
    result = check_file({"path": str(path), "gzipped": True}, gzipped=True)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert result["row_count"] == 40_000 and peak_bytes < path.stat().st_size / 10


def test_large_uncompressed_file_is_split_across_tasks(spark, tmp_path):
    rows = [(str(row_id), f"a,{row_id}") for row_id in range(20_000)]
    (tmp_path / "in.csv").write_text(
        "id,note\n" + "".join(f'{n},"{note}"\n' for n, note in rows)
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        assert (
            main(["load", f"--releases={tmp_path}/in.csv", f"--store={tmp_path}/out"])
            == 0
        )
    parts = [
        pq.read_metadata(part)
        for part in (tmp_path / "out" / "releases").glob("part-*")
    ]
    assert max(part.num_rows for part in parts) < len(rows) / 3
    assert_rows_equal(
        pq.read_table(tmp_path / "out" / "releases", columns=["id", "note"]), rows
    )
