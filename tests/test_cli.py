"""The command line: arguments, written outputs and refusals."""

import pytest

from rankflow.cli import main


def read(folder):
    return [line for file in sorted(folder.glob("part-*")) for line in file.read_text().splitlines()]


def test_ranks_one_edge(spark, tmp_path, capsys):
    (tmp_path / "edges.txt").write_text("# one link\n1 2\n")
    out = tmp_path / "out"
    assert main([str(tmp_path / "edges.txt"), str(out)]) == 0
    scores = {node: float(score) for node, score in (line.split("\t") for line in read(out / "all"))}
    assert scores == pytest.approx({"1": 0.7988, "2": 1.2012}, abs=5e-5)
    assert [line.split("\t")[:2] for line in read(out / "top10")] == [["1", "2"], ["2", "1"]]
    assert "2 nodes" in capsys.readouterr().out


def test_options_reach_the_job(spark, tmp_path, capsys):
    (tmp_path / "edges.txt").write_text("007 7\n")
    out = tmp_path / "out"
    # After one iteration at damping 0.5: 0.5 and 1.0, each plus the leak of 0.25.
    main([str(tmp_path / "edges.txt"), str(out), "--text-ids", "--damping", "0.5", "--max-iter", "1"])
    assert sorted(read(out / "all")) == ["007\t0.75", "7\t1.25"]
    assert "1 iterations, stopped at the iteration cap" in capsys.readouterr().out


def test_arguments_are_required():
    with pytest.raises(SystemExit):
        main([])
