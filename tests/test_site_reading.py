"""Tests for distributed reads of a published site, regardless of page count or size."""

from datetime import date

import pytest

from tests.building import matches, make_match_record, table, values, write_text_files
from touchline.jobs.publish import publish_site
from touchline.sources import files


def test_site_pages_are_not_listed_on_driver(spark, tmp_path):
    matches_df = matches(
        spark,
        *(
            make_match_record(n, "Ash", "Birch", "1-0", competition=f"C{n}")
            for n in range(40)
        ),
    )
    lookup_dfs = table(spark, "team_logos", []), table(spark, "focus_teams", [])
    site_df = publish_site(
        matches_df, *lookup_dfs, str(tmp_path), date(2023, 2, 6)
    ).rows
    assert not [file for file in site_df.inputFiles() if file.endswith(".html")]
    assert values(site_df.dropna(subset="link"), "teams", "leader") == [(2, "Ash")] * 40


@pytest.mark.parametrize("block_bytes", [1, 7, 5000, 10**6])
def test_every_line_is_read_once_regardless_of_block_boundaries(
    spark, tmp_path, block_bytes
):
    lines = [
        "Öl",
        "Öl",
        "a\nb",
        "<",
        *("é" * 2040 + "x" * padding for padding in range(10, 20)),
        "last",
    ]
    input_dir = write_text_files(
        tmp_path, {"a/b/c/1.txt": "<|>".join(lines), "2.txt": "only<|>", "a/3.txt": ""}
    )
    lines_df = files.read_lines(
        files.list_files(spark, input_dir, "txt", levels=2),
        input_dir,
        "<|>",
        block_bytes,
    )
    assert values(lines_df) == sorted(
        [("2.txt", "only"), *(("a/b/c/1.txt", line) for line in lines)]
    )
