"""Numbered lines of text files that many tasks read."""

import numpy as np
import pytest

from quiver.sources.text_lines import read_text_files


@pytest.mark.parametrize("part_bytes", ["1000", "128m"])
def test_lines_keep_their_numbers(spark, tmp_path, part_bytes):
    made = np.random.default_rng(6)
    texts = {f"f{i}.csv": "\n".join("é,1\r" * int(made.integers(0, 9)) for _ in range(n)) for i, n in enumerate((1, 2, 3000, 700, 40))}
    texts |= {"empty.csv": "", "ends.csv": "a\n\nb\n", "long.csv": "x" * 5000 + "\n" + "y" * 3000}
    for name, text in texts.items():
        (tmp_path / name).write_text(text, newline="")
    before = {key: spark.conf.get(key) for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for key in before:
            spark.conf.set(key, part_bytes)
        read = read_text_files(spark, f"{tmp_path}/*.csv")
        got = {(r.file_path.rsplit("/", 1)[1], r.line_no, r.text) for r in read.collect()}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    lines = {name: text.removesuffix("\n").split("\n") if text else [] for name, text in texts.items()}
    assert got == {(name, i, line) for name, found in lines.items() for i, line in enumerate(found, 1)}
