"""Text log files keep their lines and line numbers, in whatever pieces they are read."""

import pytest

from trafficlens.config import new_output_dir
from trafficlens.sources.logs import import_text_logs, numbered_lines

FILES = {
    "lb/2026/a b+c%.log": "one\n\n  two\tÜ \r\nthree\rfour\n",
    "lb/2026/long.log": "".join(f"line {i} {'x' * (i % 97)}\n" for i in range(5000)),
    "last.log": "no end of line",
    "empty.log": "",
}


@pytest.mark.parametrize("piece", ["128m", "4k"])
def test_line_numbers_do_not_depend_on_pieces(spark, tmp_path, piece):
    for name, text in FILES.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", piece)
    try:
        rows = import_text_logs(spark, str(tmp_path), f"{new_output_dir(spark, 'imported')}").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = {(r.source_file, r.line_no): r.line for r in rows}
    want = {(name, i + 1): line for name, text in FILES.items() for i, line in enumerate(text.replace("\r\n", "\n").replace("\r", "\n").removesuffix("\n").split("\n")) if text}
    assert got == want and len(rows) == len(want) and all(r.ingest_ts for r in rows)


def test_numbering_lines_moves_no_text(spark):
    staged = spark.createDataFrame([("f", 0, 7, "a"), ("f", 0, 8, "b"), ("f", 90, 3, "c")], "path string, piece long, row long, line string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        numbered = numbered_lines(staged)
        assert "BroadcastHashJoin" in numbered._jdf.queryExecution().executedPlan().toString()
        assert sorted((r.line_no, r.line) for r in numbered.collect()) == [(1, "a"), (2, "b"), (3, "c")]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
