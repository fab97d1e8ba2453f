import pytest
from pyspark.sql import functions as F

from cratedigger.operators import reports
from cratedigger.plans import jobs
from cratedigger.plans.pipelines import build_catalog, load_batches, withdraw_batches
from cratedigger.plans.warehouse import CHANGES, FACTS, TOTALS
from cratedigger.plans.warehouse_reports import publish_reports, report_changes
from cratedigger.schemas import RELEASE_META, RELEASE_STYLES_BRIDGE, STYLES_DIM

KEYS = ["report", "group_1", "group_2", "measure"]


def figures(published):
    return {tuple(r)[:4]: r["value"] for r in published.collect()}


def from_all_facts(wh):
    """The figures of the six reports, each from the fact table itself."""
    facts, releases = wh.read_facts(), wh.published("release_meta_dim", RELEASE_META).read()
    bridge, styles = wh.published("release_styles_bridge", RELEASE_STYLES_BRIDGE).read(), wh.published("styles_dim", STYLES_DIM).read()
    per_report = {
        "conversion_rates": (0, reports.conversion_rates(facts)),
        "multi_item_purchase_sessions": (2, reports.multi_item_purchase_sessions(facts)),
        "recommendation_relevance": (1, reports.recommendation_relevance(facts)),
        "stats_release_label": (1, reports.stats_release_label(facts, releases)),
        "stats_release_style": (1, reports.stats_release_style(facts, releases, bridge, styles)),
        "stats_user_city_country": (2, reports.stats_user_city_country(facts, wh.read_users())),
    }
    out = {}
    for name, (n, report) in per_report.items():
        for r in report.collect():
            keys = (*r[:n], None, None)[:2]
            out |= {(name, *keys, c): None if r[c] is None else float(r[c]) for c in report.columns[n:]}
    return out


@pytest.fixture
def loaded(spark, small_dir):
    raw = jobs.raw_logs(spark, small_dir)
    batches = sorted(r[0] for r in raw.select("batch_id").distinct().collect())
    batches = [*batches[:3], *batches[-3:]]  # of two months
    wh = jobs.new_warehouse(spark, small_dir)
    build_catalog(spark, jobs.catalog(spark, small_dir), wh)
    load_batches(wh, raw, batches[:-1])
    return wh, raw, batches


def test_reports_from_stored_totals_equal_those_from_all_facts(loaded):
    wh, raw, batches = loaded
    assert figures(publish_reports(wh)) == pytest.approx(from_all_facts(wh), rel=1e-12)
    wh.fold()
    first = {b: e["load"] for b, e in wh.live(TOTALS).items()}
    steps = [
        (lambda: load_batches(wh, raw, batches[-1:]), batches[-1:]),
        (lambda: load_batches(wh, raw.where(F.crc32("session_id") % 2 == 0), batches[:1]), batches[:1]),
        (lambda: withdraw_batches(wh, batches[1:2]), batches[1:2]),
    ]
    for change, touched in steps:
        change()
        assert figures(publish_reports(wh)) == pytest.approx(from_all_facts(wh), rel=1e-12)
        now = {b: e["load"] for b, e in wh.live(TOTALS).items()}
        assert {b for b in now if now[b] != first.get(b)} == set(touched)  # other facts weren't read again
        first = now
    wh.fold()
    assert figures(publish_reports(wh)) == pytest.approx(from_all_facts(wh), rel=1e-12)


def test_folding_leaves_users_as_they_are(loaded):
    wh, raw, batches = loaded
    rows = lambda as_of=None: sorted(map(repr, wh.read_users(as_of).collect()))
    before, last = rows(), wh.next_load() - 1
    wh.fold()
    assert rows() == before and set(wh.live(f"{CHANGES}_folded")) == set(wh.live(FACTS))
    folders = wh.next_load()
    wh.fold()
    assert wh.next_load() == folders  # nothing new, nothing written
    load_batches(wh, raw, batches[-1:])
    load_batches(wh, raw, batches[:1])  # the fold of its month doesn't hold any more
    unfolded = rows()
    wh.fold()
    assert rows() == unfolded != before
    assert rows(last) == before


def test_changes_turn_the_old_reports_into_the_new(loaded):
    wh, raw, batches = loaded
    old = publish_reports(wh)
    load_batches(wh, raw, ["2099010100"])  # a batch without events
    assert report_changes(old, publish_reports(wh)).isEmpty()
    load_batches(wh, raw, batches[-1:])
    new = publish_reports(wh)
    result = figures(old)
    for r in report_changes(old, new).collect():
        key = tuple(r)[:4]
        assert (r["change"] == "added") == (key not in result) and r["old_value"] == result.get(key)
        result[key] = r["new_value"]
        if r["change"] == "removed":
            del result[key]
    assert result == pytest.approx(figures(new), rel=1e-9)


def test_changes_tell_null_values_from_missing_rows(spark):
    schema = "report string, group_1 string, group_2 string, measure string, value double"
    old = spark.createDataFrame([("r", None, None, "a", None), ("r", "x", None, "a", None), ("r", "y", None, "a", 1.0), ("r", "z", None, "a", 3.0)], schema)
    new = spark.createDataFrame([("r", None, None, "a", None), ("r", "x", None, "a", 0.0), ("r", "y", None, "a", 1.0 + 1e-12), ("r", "w", None, "a", None)], schema)
    found = {r["group_1"]: (r["change"], r["old_value"], r["new_value"]) for r in report_changes(old, new).collect()}
    assert found == {"x": ("changed", None, 0.0), "z": ("removed", 3.0, None), "w": ("added", None, None)}
