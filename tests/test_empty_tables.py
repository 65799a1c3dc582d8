"""Jobs on a saved run or a link graph without rows."""

import pytest

from rankflow.jobs import link_graph, link_ranking, saved_state
from rankflow.tables import load


@pytest.fixture()
def empty_dir(spark, data_dir, tmp_path):
    for name in ("saved_state", "links", "url_ids"):
        load(spark, f"{data_dir}/sf0.001", name).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("job", [saved_state.snapshot_state, saved_state.rank_step])
def test_no_saved_state(spark, empty_dir, job):
    found = job(spark, empty_dir)
    assert found.columns == ["node", "score", "prev_score", "iteration"]
    assert found.count() == 0


@pytest.mark.parametrize("job", [
    link_ranking.click_depth,
    link_ranking.personalized_rank,
    link_ranking.backlink_report,
    link_ranking.merged_page_rank,
    link_ranking.refresh_scores,
    link_ranking.hubs_and_authorities,
    link_ranking.anchor_search_index,
    link_ranking.harmonic_centrality,
    link_graph.page_clustering,
    link_graph.related_pages,
    link_graph.web_regions,
])
def test_no_links(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
