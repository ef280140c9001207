"""Tests for graph algorithms against reference solutions, and for models against baselines on held-out views."""

from collections import Counter, defaultdict
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from clicktide import jobs
from clicktide.operators import navigation
from clicktide.plans.catalog import QUERIES
from clicktide.sources.feeds import ORDER_FEED
from tests.support import (
    to_multiset,
    write_input_rows,
    make_df,
    run_sql,
    run_checks_concurrently,
)

SIX_HOURS_MS = 21_600_000


def load_navigable_views(shop) -> list[dict]:
    query = """
        SELECT *, EXISTS (SELECT 1 FROM order_feed AS orders
                          WHERE orders.user_id = views.user_id
                            AND orders.ts_ms BETWEEN views.ts_ms AND views.ts_ms + 5000) AS ordered
        FROM page_views AS views WHERE user_id IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL
        ORDER BY user_id, ts_ms, seq"""
    return run_sql(query, shop).drop_columns("received_at").to_pylist()


def find_transitions(views: list[dict]) -> list[tuple[dict, dict]]:
    return [
        (view, next_view)
        for view, next_view in pairwise(views)
        if view["user_id"] == next_view["user_id"]
        and view["url"] != next_view["url"]
        and next_view["ts_ms"] - view["ts_ms"] <= 1_800_000
    ]


def make_site_graph(
    spark, links: list[tuple[str, str]], isolated_urls=()
) -> navigation.SiteGraph:
    urls = {url for link in links for url in link}.union(isolated_urls)
    weighted_links = [(*link, count) for link, count in Counter(links).items()]
    return navigation.SiteGraph(
        make_df(spark, "url string", [(url,) for url in urls]),
        make_df(spark, "url string, next_url string, moves bigint", weighted_links),
    )


def assert_page_rank(scores, urls: list[str], links: list[tuple[str, str]]):
    url_index = {url: i for i, url in enumerate(urls)}
    adjacency = np.zeros((len(urls), len(urls)))
    for source, target in links:
        adjacency[url_index[target], url_index[source]] += 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    expected = np.linalg.solve(
        np.eye(len(urls)) - 0.85 * adjacency / adjacency.sum(axis=0),
        np.full(len(urls), 0.15 / len(urls)),
    )
    scores = dict(scores.collect())
    assert scores == pytest.approx(dict(zip(urls, expected)), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)


def test_page_rank_on_shop_traffic(spark, small_shop):
    views = load_navigable_views(small_shop)
    links = [
        (view["url"], next_view["url"]) for view, next_view in find_transitions(views)
    ]
    assert_page_rank(
        QUERIES["navigation_page_rank"](spark, small_shop),
        sorted({view["url"] for view in views}),
        links,
    )


def test_page_rank_with_spider_traps_and_dangling_nodes(spark):
    links = [*pairwise("hababa"), *pairwise("hcdefc"), *pairwise("hxyzx"), ("h", "")]
    urls = sorted({url for link in links for url in link} | {"alone"})
    assert_page_rank(
        navigation.page_rank(make_site_graph(spark, links, ["alone"])), urls, links
    )


def test_page_rank_with_partitioned_hub_links(spark, monkeypatch):
    monkeypatch.setattr(navigation, "LINKS_PER_PART", 3)
    leaves = [f"/leaf/{i}" for i in range(20)]
    links = [("/", leaf) for leaf in leaves + leaves[:5]] + [
        (leaf, "/") for leaf in leaves[::3]
    ]
    assert_page_rank(
        navigation.page_rank(make_site_graph(spark, links)), ["/", *leaves], links
    )


def test_page_rank_iterations_do_not_shuffle_links_or_urls(spark, monkeypatch):
    original_advance = navigation.IterationCheckpointer.advance
    shuffled_columns = set()

    def record_shuffled_columns(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.executedPlan()
        if node.nodeName().endswith("Exchange"):
            shuffled_columns.update(node.schema().fieldNames())
        for i in range(node.children().size()):
            record_shuffled_columns(node.children().apply(i))

    def advance_spy(self, df):
        record_shuffled_columns(df._jdf.queryExecution().executedPlan())
        return original_advance(self, df)

    monkeypatch.setattr(navigation.IterationCheckpointer, "advance", advance_spy)
    links = list(pairwise("abc"))
    assert_page_rank(
        navigation.page_rank(make_site_graph(spark, links)), list("abc"), links
    )
    assert shuffled_columns and not shuffled_columns & {"url", "next_url", "share"}


def test_click_depth_on_long_chain_with_shortcut(spark, monkeypatch):
    monkeypatch.setattr(navigation, "STEPS_BEFORE_LEAPS", 1)
    pages = [f"/page/{i}" for i in range(150)]
    links = [*pairwise(["/", *pages]), *pairwise(reversed(pages)), ("island", "/")]
    links += [
        (pages[20], "hub"),
        *[("hub", f"/leaf/{i}") for i in range(9)],
        ("hub", pages[70]),
    ]

    expected, frontier, depth = {}, {"/"}, 0
    while frontier:
        expected.update(dict.fromkeys(frontier, depth))
        frontier, depth = {
            target for source, target in links if source in frontier
        } - expected.keys(), depth + 1
    depths_df = navigation.click_depth(make_site_graph(spark, links), start_url="/")
    assert to_multiset(depths_df) == to_multiset([*expected.items(), ("island", None)])


def test_click_depth_is_null_when_start_url_is_missing(spark):
    depths_df = navigation.click_depth(
        make_site_graph(spark, [("a", "b")]), start_url="/"
    )
    assert to_multiset(depths_df) == to_multiset([("a", None), ("b", None)])


def test_next_page_model_beats_most_frequent_transition_baseline(spark, medium_shop):
    views = load_navigable_views(medium_shop)
    cutoff = max(view["ts_ms"] for view in views) - SIX_HOURS_MS
    transitions = find_transitions(views)
    transition_counts = defaultdict(Counter)
    for view, next_view in transitions:
        if next_view["ts_ms"] < cutoff:
            transition_counts[view["url"]][next_view["url"]] += 1
    baseline = {
        url: min(counts, key=lambda target: (-counts[target], target))
        for url, counts in transition_counts.items()
    }
    held_out = [
        (view["seq"], view["url"], next_view["url"])
        for view, next_view in transitions
        if view["ts_ms"] >= cutoff
    ]

    predictions = QUERIES["next_page_model"](spark, medium_shop).collect()
    assert to_multiset(row[:3] for row in predictions) == to_multiset(held_out)
    num_correct = sum(row.predicted_url == row.next_url for row in predictions)
    assert num_correct > sum(
        baseline.get(url) == next_url for _, url, next_url in held_out
    )


def area_under_curve(scores: list[float], labels: list[bool]) -> float:
    positives = sum(labels)
    negatives = len(labels) - sum(labels)
    return (
        pd.Series(scores).rank()[labels].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)


def gain_over_the_share_per_path(shop, spark) -> float:
    views_pdf = pd.DataFrame(load_navigable_views(shop)).set_index("seq")
    views_pdf["path"] = views_pdf["url"].str.partition("?")[0]
    is_held_out = views_pdf["ts_ms"] >= views_pdf["ts_ms"].max() - SIX_HOURS_MS
    train_pdf = views_pdf[~is_held_out]
    test_pdf = views_pdf[is_held_out]
    baseline = (
        test_pdf["path"]
        .map(train_pdf.groupby("path")["ordered"].mean())
        .fillna(train_pdf["ordered"].mean())
    )

    predictions = QUERIES["order_propensity_model"](spark, shop).collect()
    assert to_multiset(row[:2] for row in predictions) == to_multiset(
        test_pdf["ordered"].items()
    )
    assert all(0 < row.probability < 1 for row in predictions)
    model_auc = area_under_curve(
        [row.probability for row in predictions], [row.ordered for row in predictions]
    )
    return model_auc - area_under_curve(list(baseline), list(test_pdf["ordered"]))


def test_order_propensity_beats_per_path_baseline_given_enough_orders(
    spark, medium_shop
):
    assert gain_over_the_share_per_path(medium_shop, spark) > 0.02


@pytest.fixture(scope="module")
def gains_on_few_users(request, large_shop, tmp_path_factory):
    def prepare_check(hundredth):
        data_dir = tmp_path_factory.mktemp("few_users")
        for table_name in ("page_views", "order_feed"):
            sample = run_sql(
                f"FROM {table_name} WHERE hash(user_id) % 100 = {hundredth}", large_shop
            )
            pq.write_table(sample, data_dir / f"{table_name}.parquet")
        return partial(gain_over_the_share_per_path, str(data_dir))

    yield from run_checks_concurrently(request, prepare_check)


@pytest.mark.parametrize("hundredth", range(2, 100, 9))
def test_order_propensity_is_comparable_to_per_path_baseline_on_small_samples(
    request, gains_on_few_users, hundredth
):
    assert gains_on_few_users[request.node.nodeid].result() >= -0.02


def test_saved_models_score_new_views_without_leaking_post_cutoff_data(spark, tmp_path):
    past_views = [
        (f"u{user}", url, time)
        for user in range(20)
        for url, time in [("/a?x", 0), ("/till", 10_000)]
    ]
    future_views = [
        (f"u{user}", url, time)
        for user in range(99)
        for url, time in [("/a?x", 90_000), ("/z", 99_000)]
    ]
    orders = [("o", f"u{user}", 11_000) for user in range(20)] + [
        ("o", f"u{user}", 90_000) for user in range(99)
    ]
    views_path = write_input_rows(tmp_path / "views", past_views + future_views)
    orders_path = write_input_rows(tmp_path / "orders", orders, feed=ORDER_FEED)
    new_views = [
        ("n", "/a?y", 0),
        ("n", "/till", 1),
        ("m", "/unseen", 0),
        ("m", None, 1),
    ]
    new_views_path = write_input_rows(tmp_path / "new", new_views)
    next_page_path = str(tmp_path / "next_page")
    propensity_path = str(tmp_path / "propensity")

    jobs.navigation.train_next_page(
        spark, views=views_path, model=next_page_path, before_ms=90_000
    )
    predictions_df = jobs.navigation.predict_next_page(
        spark, views=new_views_path, model=next_page_path
    )
    assert to_multiset(predictions_df.select("predicted_url")) == to_multiset(
        [("/till",)] * 3
    )

    jobs.navigation.train_order_propensity(
        spark,
        views=views_path,
        orders=orders_path,
        model=propensity_path,
        before_ms=90_000,
    )
    scored_df = jobs.navigation.score_order_propensity(
        spark, views=new_views_path, model=propensity_path
    )
    assert [row.seq for row in scored_df.orderBy("probability").collect()] == [1, 3, 2]
