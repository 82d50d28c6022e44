"""Headed CSV files are read by column name, with missing-value tokens as NULL."""

from __future__ import annotations

import random
import tempfile
from pathlib import Path

import pytest


def _write(folder: Path, name: str, text: str) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text(text)


def test_csv_copy_keeps_spaces_and_quotes(spark, tmp_path):
    from tarmac.sources.files import write_csv

    rows = [(' edge "spaces" ', 1), ("a,b", 2)]
    write_csv(spark.createDataFrame(rows, "name string, n int"), str(tmp_path / "out"))
    back = spark.read.options(header=True, escape='"').schema("name string, n int").csv(str(tmp_path / "out")).collect()
    assert sorted(map(tuple, back)) == sorted(rows)


def test_empty_report_replaces_an_earlier_one(spark, tmp_path):
    from tarmac.sources.files import write_csv

    rows, out = spark.createDataFrame([("a", 1)], "name string, n int"), tmp_path / "report"
    assert not write_csv(rows.limit(0), str(out), skip_empty=True) and not out.exists()
    assert write_csv(rows, str(out), skip_empty=True) and list(out.glob("*.csv"))
    assert not write_csv(rows.limit(0), str(out), skip_empty=True) and not list(out.glob("*.csv"))


def odd_csv(rng: random.Random, end: str) -> str:
    """A made-up file whose fields hold commas, quotes, line breaks and empty lines."""
    piece = lambda: rng.choice(["a", "bc ", " d", ",", '""', end, end * 2, "é", "--", ""])
    quoted = lambda: '"' + "".join(piece() for _ in range(rng.randrange(12))) + '"'
    rows = [",".join(rng.choice([quoted(), "plain", "", str(i)]) for _ in range(3)) for i in range(400)]
    rows[200] = '1,"' + f"long line{end}" * 300 + '",2'
    return end.join(["first,second name,third", *rows, ""])
