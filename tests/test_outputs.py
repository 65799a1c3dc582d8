"""Published files: round trips, single ordered files, refusal to overwrite,
snapshots, and continuing a stopped run."""

import os

import pytest

from rankflow.operators.results import top_k
from rankflow.plans.pagerank import pagerank, resume_pagerank
from rankflow.sources.edge_lines import read_edge_list
from rankflow.sources.rank_lines import read_ranks
from rankflow.sources.writers import (
    export_edge_list,
    read_rank_folder,
    read_snapshots,
    read_top_file,
    snapshot_state,
    write_ranks,
    write_top_k,
)

EDGES = [(1, 2), (1, 3), (2, 3), (3, 1), (3, 4), (-5, 1), (7, 7)]


@pytest.fixture()
def ranked(spark):
    return pagerank(spark.createDataFrame(EDGES, "src long, dst long"))


def test_ranks_round_trip_bit_for_bit(spark, ranked, scratch):
    path = os.path.join(scratch, "all")
    write_ranks(ranked.ranks, path, ordered=True)
    back = {r.node: r.score for r in read_rank_folder(spark, path).collect()}
    assert back == {r.node: r.score for r in ranked.ranks.collect()}
    again = {r.node: r.score for r in read_ranks(spark, path).collect()}
    assert again == back
    nodes = [int(line.split("\t")[0]) for f in sorted(os.listdir(path)) if f.startswith("part") for line in open(os.path.join(path, f))]
    assert nodes == sorted(nodes)


def test_existing_folder_is_refused_and_kept(spark, ranked, scratch):
    path = os.path.join(scratch, "taken")
    os.makedirs(path)
    marker = os.path.join(path, "keep.txt")
    open(marker, "w").write("x")
    with pytest.raises(Exception):
        write_ranks(ranked.ranks, path)
    assert os.listdir(path) == ["keep.txt"]


def test_top_list_is_one_ordered_file(spark, ranked, scratch):
    path = os.path.join(scratch, "top10")
    write_top_k(top_k(ranked.ranks, 10), path)
    parts = [f for f in os.listdir(path) if f.startswith("part")]
    assert len(parts) == 1
    lines = open(os.path.join(path, parts[0])).read().splitlines()
    assert [int(line.split("\t")[0]) for line in lines] == list(range(1, len(lines) + 1))
    assert [tuple(r) for r in read_top_file(spark, path).collect()] == [tuple(r) for r in top_k(ranked.ranks, 10).collect()]


def test_edge_list_export_reads_back_as_the_same_multiset(spark, scratch):
    edges = spark.createDataFrame(EDGES + [(1, 2), (-9223372036854775808, 0)], "src long, dst long")
    path = os.path.join(scratch, "edges")
    export_edge_list(edges, path)
    back = sorted((r.src, r.dst) for r in read_edge_list(spark, path).collect())
    assert back == sorted((r.src, r.dst) for r in edges.collect())


def test_snapshot_replaces_only_its_iteration(spark, ranked, scratch):
    root = os.path.join(scratch, "snapshots")
    state = ranked.state()
    snapshot_state(state, root, 3)
    snapshot_state(state.limit(2), root, 4)
    back = snapshot_state(state, root, 4)
    assert sorted(tuple(r) for r in back.drop("iteration").collect()) == sorted(tuple(r) for r in state.collect())
    counts = {r.iteration: r["count"] for r in read_snapshots(spark, root).groupBy("iteration").count().collect()}
    assert counts == {3: state.count(), 4: state.count()}


def test_stopped_run_resumes_to_the_same_result(spark, scratch):
    edges = spark.createDataFrame(EDGES, "src long, dst long")
    whole = pagerank(edges)
    first = pagerank(edges, max_iter=3, state_dir=os.path.join(scratch, "run"))
    assert first.iterations == 3
    saved = read_snapshots(spark, os.path.join(scratch, "run"))
    resumed = resume_pagerank(edges, saved)
    assert resumed.iterations == whole.iterations
    assert {r.node: r.score for r in resumed.ranks.collect()} == pytest.approx(
        {r.node: r.score for r in whole.ranks.collect()}, abs=1e-12
    )


def test_edge_file_job_end_to_end(spark, scratch):
    from rankflow.jobs.edge_files import run_job

    src = os.path.join(scratch, "in")
    os.makedirs(src)
    with open(os.path.join(src, "a.txt"), "w") as f:
        f.write("# made-up graph for the test\n1 2\n1\t3\n\n2 3\n3 1\n3 4\nbad line here,\n")
    with open(os.path.join(src, "b.txt"), "w") as f:
        f.write("-5 1\n7 7\n")
    out = os.path.join(scratch, "out")
    result = run_job(spark, src, out, pad=True)
    want = {r.node: r.score for r in pagerank(spark.createDataFrame(EDGES, "src long, dst long")).ranks.collect()}
    got = {r.node: r.score for r in read_rank_folder(spark, os.path.join(out, "all")).collect()}
    assert got == pytest.approx(want, abs=1e-12)
    assert result.iterations > 1
    top = read_top_file(spark, os.path.join(out, "top10")).collect()
    assert [r.position for r in top] == list(range(1, 11))
    rejects = spark.read.parquet(os.path.join(out, "rejects")).collect()
    assert [r.value for r in rejects] == ["bad line here,"]
    with pytest.raises(FileExistsError):
        run_job(spark, src, out)


def test_edge_file_job_on_comments_only(spark, scratch):
    from rankflow.jobs.edge_files import run_job

    src = os.path.join(scratch, "in")
    os.makedirs(src)
    with open(os.path.join(src, "a.txt"), "w") as f:
        f.write("# nothing but comments\n#\n")
    out = os.path.join(scratch, "out")
    result = run_job(spark, src, out)
    assert result.iterations == 1
    assert read_rank_folder(spark, os.path.join(out, "all")).count() == 0
    assert spark.read.parquet(os.path.join(out, "rejects")).count() == 0
