"""Result tables written and read back."""

from __future__ import annotations

import pytest

from tallyloom.operators.tokens import token_posting_blocks
from tallyloom.plans import alignments, licenses, lines, stored, tokens


@pytest.mark.parametrize(
    "write, query",
    [
        (stored.write_license_samples, licenses.license_samples),
        (stored.write_malformed_lines, licenses.license_malformed_lines),
        (stored.write_deduplicated_log, licenses.sched_log_dedup),
        (stored.write_source_lines, lines.source_lines),
        (stored.write_token_index, tokens.token_posting_blocks),
        (stored.write_alignment_validation, alignments.alignment_validation),
    ],
)
def test_written_tables_read_back(spark, tables_odd, tmp_path, write, query):
    path = f"{tmp_path}/table"
    write(spark, tables_odd, path)
    found, expected = spark.read.parquet(path), query(spark, tables_odd)
    assert found.columns == expected.columns and found.count() > 0
    assert found.exceptAll(expected).count() == 0 and expected.exceptAll(found).count() == 0
    with pytest.raises(FileExistsError):
        write(spark, tables_odd, path)


def test_rejected_rows_lie_beside_the_table(spark, tables_odd, tmp_path):
    stored.write_license_samples(spark, tables_odd, f"{tmp_path}/samples")
    malformed = licenses.license_malformed_lines(spark, tables_odd)
    assert spark.read.parquet(f"{tmp_path}/samples_rejected").count() == malformed.count()
    stored.write_alignment_validation(spark, tables_odd, f"{tmp_path}/errors")
    rejected = spark.read.parquet(f"{tmp_path}/errors_rejected")
    assert rejected.count() == alignments.alignment_validation(spark, tables_odd).where("invalid").count()
    assert {"record_id", "seq", "errors"} <= set(rejected.columns)


def test_an_existing_quarantine_stops_the_job_before_it_writes(spark, tables_odd, tmp_path):
    (tmp_path / "samples_rejected").mkdir()
    with pytest.raises(FileExistsError):
        stored.write_license_samples(spark, tables_odd, f"{tmp_path}/samples")
    assert not (tmp_path / "samples").exists()


def test_posting_blocks_cover_ranges_of_ids(spark):
    files = spark.createDataFrame([(0, "a b"), (9, "a a"), (10, "a"), (25, "b"), (-1, "b"), (26, None)], "id long, text string")
    found = {(r.token, r.block): r.file_ids for r in token_posting_blocks(files, "text", "id", block_size=10).collect()}
    assert found == {("a", 0): [0, 9], ("a", 1): [10], ("b", 0): [0], ("b", 2): [25], ("b", -1): [-1]}
