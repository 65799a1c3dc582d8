"""A ranking job that is stopped at any point, then started again on its own output folder."""

import pytest

from rankflow.jobs import edge_files
from rankflow.jobs.edge_files import continue_edge_file_job, run_edge_file_job
from rankflow.plans import pagerank as plan


class Stopped(Exception):
    pass


@pytest.fixture(scope="module")
def lines(spark):
    texts = ["# made-up links", "x y z"] + [f"{i % 37} {(i * 5 + i // 9) % 41}" for i in range(300)]
    return spark.createDataFrame([(i, "a.txt", i + 1, v) for i, v in enumerate(texts)], "line_id long, file_name string, line_no long, value string")


@pytest.fixture(scope="module")
def whole(lines, tmp_path_factory):
    """The outputs of a run that nothing stops."""
    out = tmp_path_factory.mktemp("whole") / "out"
    run_edge_file_job(lines.sparkSession, lines, str(out))
    return outputs(out)


def outputs(out):
    def text(name):
        return [line.split("\t") for part in sorted((out / name).glob("part-*")) for line in part.read_text().splitlines()]

    return {
        "all": [(node, pytest.approx(float(score))) for node, score in text("all")],
        "top10": [(position, node) for position, node, _ in text("top10")],
        "iterations": sorted(int(p.name.partition("=")[2]) for p in (out / "state").iterdir()),
        "tables": sorted(p.name for p in out.iterdir() if "unfinished" not in p.name),
    }


@pytest.mark.parametrize("stop_at", ["lines", "rejects", "all", "top10", "trace"])
def test_stopped_while_a_table_is_written(spark, lines, whole, tmp_path, monkeypatch, stop_at):
    publish, out = edge_files.publish, tmp_path / "out"

    def stopping(session, write, path):
        if path.endswith(f"/{stop_at}"):
            write(f"{path}-unfinished-0")
            raise Stopped
        publish(session, write, path)

    monkeypatch.setattr(edge_files, "publish", stopping)
    with pytest.raises(Stopped):
        run_edge_file_job(spark, lines, str(out))
    monkeypatch.setattr(edge_files, "publish", publish)
    before = {p: p.stat().st_mtime_ns for p in out.glob("state/*/_SUCCESS")}
    continue_edge_file_job(spark, lines, str(out))
    assert outputs(out) == whole
    # No saved iteration was computed again.
    assert before.items() <= {p: p.stat().st_mtime_ns for p in out.glob("state/*/_SUCCESS")}.items()


def test_stopped_again_and_again(spark, lines, whole, tmp_path):
    out = tmp_path / "out"
    result = run_edge_file_job(spark, lines, str(out), pause_after=1)
    assert not (out / "all").exists()
    (out / "state" / "iteration=2").mkdir()
    (out / "state" / "iteration=2" / "part-0.parquet").write_bytes(b"half written")
    while not result.converged:
        result = continue_edge_file_job(spark, lines, str(out), pause_after=4)
    assert outputs(out) == whole
    assert [r.iteration for r in spark.read.parquet(f"{out}/trace").orderBy("iteration").collect()] == whole["iterations"]
    with pytest.raises(FileExistsError):
        continue_edge_file_job(spark, lines, str(out))
    assert outputs(out) == whole


def test_text_ids_go_on_too(spark, lines, tmp_path):
    out = str(tmp_path / "out")
    run_edge_file_job(spark, lines, out, id_type="string", pause_after=2)
    found = continue_edge_file_job(spark, lines, out, id_type="string")
    want = plan.pagerank(edge_files.edge_lines.parse_edges(lines, id_type="string"))
    assert dict(found.ranks.collect()) == pytest.approx(dict(want.ranks.collect()))
