"""Tests for the corpus CLI commands, using synthetic pages and documents."""

from datetime import UTC, datetime

import pyarrow as pa
import pytest

from millwright.llm.cli import EXIT_CORRUPTED, main
from millwright.llm.warc import build_resource_record
from tests.llm.corpus import (
    make_df,
    random_text,
    table,
    collect_tuples,
    write_data_folder,
)

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)


def test_report_command_writes_output(spark, tmp_path):
    folder = write_data_folder(
        tmp_path, documents=table([(1, random_text(1, 90)), (2, "again " * 90)])
    )
    assert main(["report", folder, "quality_verdicts", f"{folder}/out"]) == 0
    assert collect_tuples(spark.read.parquet(f"{folder}/out"), "doc_id", "kept") == [
        (1, True),
        (2, False),
    ]
    with pytest.raises(SystemExit):
        main(["report", folder, "read_table", f"{folder}/other"])


def test_audit_detects_corruption_without_original_archives(spark, tmp_path, capsys):
    pages = make_df(
        spark,
        [(i, f"http://a.example/{i}", f"<p>Page {i}") for i in range(5)],
        PAGE_SCHEMA,
    )
    records = pages.select(
        build_resource_record(datetime(2024, 1, 1, tzinfo=UTC))
    ).collect()
    archive = tmp_path / "archives" / "a.warc"
    trees_folder = f"{tmp_path}/trees"
    archive.parent.mkdir()
    archive.write_bytes("".join(f"{record}\r\n\r\n" for (record,) in records).encode())
    assert main(["seal", str(archive.parent), trees_folder]) == 0
    assert main(["audit", trees_folder, str(archive.parent), f"{tmp_path}/sound"]) == 0

    # Simulate corruption by changing one byte.
    archive.write_bytes(archive.read_bytes().replace(b"Page 3", b"Pag? 3"))
    assert (
        main(["audit", trees_folder, str(archive.parent), f"{tmp_path}/damaged"])
        == EXIT_CORRUPTED
    )
    assert capsys.readouterr().out.splitlines() == ["intact: 1", "altered: 1"]
    assert (
        spark.read.parquet(f"{tmp_path}/damaged").first().target_uri
        == "http://a.example/3"
    )
