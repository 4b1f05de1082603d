"""The command line: cut a Parquet feed, then report on the written CSV feed."""

from __future__ import annotations

import os

from tables import data_dir
from transitslice.cli import main
from transitslice.jobs import bbox


def test_cli_box_cut_then_metadata(spark, scratch, capsys):
    out = os.path.join(scratch, "cut")
    src = data_dir("sf0.001")
    assert main(["extract-bbox", src, out, "--bbox", "2.75,44.0,3.5,44.5"]) == 0
    printed = dict(line.split("\t") for line in capsys.readouterr().out.splitlines() if "\t" in line)
    assert int(printed[f"{out}/stop_times.txt"]) == bbox.bbox_stop_times(spark, src).count()
    assert main(["metadata", out]) == 0
    text = capsys.readouterr().out
    assert "Service start date: " in text and "Service end date: " in text


def test_cli_regions(spark, scratch, capsys):
    out = os.path.join(scratch, "regions")
    src = data_dir("sf0.001")
    assert main(["extract-regions", src, out, "--region", "a=2.6,44.45,2.8,44.6",
                 "--region", "b=2.75,44.0,3.5,44.5"]) == 0
    assert os.path.isdir(os.path.join(out, "region=b", "file=stop_times.txt"))
