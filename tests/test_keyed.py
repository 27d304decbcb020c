"""Facts in normal form on small hand-worked deliveries, and how good the estimated hunger index is."""

from __future__ import annotations

from datetime import datetime

import pytest

from starmart.operators.versions import versions
from starmart.plans import keyed as kd

T1, T2, T3, T4 = (datetime(2020, 1, day) for day in range(1, 5))
INDEX = "country_name string, country_id string, year int, ghi_score double, source_file string, loaded_at timestamp"


def index(spark, rows):
    return [(spark.createDataFrame(rows, INDEX), {"ghi_score": "ghi"})]


def test_latest_value_wins_and_null_replaces_nothing(spark):
    # Invented deliveries of one country under two names, an area without a code, and a blank code.
    rows = [
        ("Old", "AAA", 2000, 10.0, "a", T1),
        ("New", "AAA", 2000, 12.0, "b", T3),
        ("New", "AAA", 2000, 11.0, "c", T3),
        ("New", "AAA", 2000, 13.0, "c", T3),
        ("New", "AAA", 2000, None, "d", T4),
        ("Old", "AAA", 2000, 10.0, "a", T1),
        ("Land", None, 2000, 0.0, "a", T1),
        ("Land", "", 2000, -1.0, "a", T2),
        ("Land", None, 2006, None, "a", T2),
    ]
    found = sorted(tuple(r) for r in kd.keyed_facts(index(spark, rows)).collect())
    assert found == [("country", "AAA", 2000, "ghi", 13.0, T3), ("region", "Land", 2000, "ghi", -1.0, T2)]


def test_versions_close_each_other(spark):
    states = spark.createDataFrame([("a", T1, 1.0), ("a", T2, 1.0), ("a", T3, 2.0), ("a", T4, 1.0), ("b", T2, 5.0)], "k string, loaded_at timestamp, v double")
    found = sorted(tuple(r) for r in versions(states, ["k"], "v").select("k", "valid_from", "valid_to", "v", "is_current").collect())
    assert found == [("a", T1, T3, 1.0, False), ("a", T3, T4, 2.0, False), ("a", T4, None, 1.0, True), ("b", T2, None, 5.0, True)]


def test_history_holds_what_was_current_at_any_time(spark, sf0001):
    sources = kd.delivered_values(spark, sf0001)
    history = kd.fact_history(sources).toPandas()
    for moment in history.valid_from.quantile([0.1, 0.5, 0.9]):
        until = [(rows.where(rows.loaded_at <= moment.to_pydatetime()), items) for rows, items in sources]
        expected = kd.keyed_facts(until).toPandas()
        then = history[(history.valid_from <= moment) & ~(history.valid_to <= moment)]
        key = ["kind", "area", "year", "item", "value"]
        assert len(then) and set(then[key].itertuples(index=False, name=None)) == set(expected[key].itertuples(index=False, name=None))
        assert len(then) == len(expected)


@pytest.fixture(scope="module")
def scored(spark, sf001):
    return kd.keyed_facts(kd.delivered_values(spark, sf001)).persist()


def test_estimates_come_close_to_scores(scored):
    found = kd.ghi_estimates(scored).toPandas()
    assert not found.estimate.isna().any() and found.estimate.between(0, 100).all()
    assert len(found) == found.country_id.nunique() * 22 and found.country_id.nunique() > 100
    known = found.dropna()
    assert (known.estimate - known.score).abs().mean() <= 0.4 * (known.score - known.score.mean()).abs().mean()


def test_a_score_has_no_part_in_its_own_estimate(spark):
    rows = [(c, c, y, s, "f", T1) for c, y, s in [("A", 2000, 30.0), ("A", 2006, 20.1), ("B", 2000, 7.3), ("C", 2006, 50.7), ("C", 2021, 33.3), ("D", 2012, 5.5)]]
    rows.append(("Z", "ZZ_TOTAL", 2000, 99.0, "f", T1))

    def estimates(rows):
        return {(r.country_id, r.year): r.estimate for r in kd.ghi_estimates(kd.keyed_facts(index(spark, rows))).collect()}

    before = estimates(rows)
    assert len(before) == 4 * 22
    for k, (name, code, year, score, *rest) in enumerate(rows[:6]):
        changed = [*rows[:k], (name, code, year, score + 41.7, *rest), *rows[k + 1 :]]
        assert estimates(changed)[code, year] == before[code, year]
    assert estimates(rows[5:6]) == {("D", 2012): kd.USUAL_SCORE}
    assert estimates([("A", "A", 2000, None, "f", T1)]) == {}
