import datetime as dt
import itertools
import math
from collections import defaultdict

import numpy as np
import pytest

from sightrank.plans import rates, summaries, volumes
from sightrank.schemas import LOCATION_ID

from .oracle import assert_same_rows, duck_rows

CASES = [
    (rates.review_rate_as_of, rates.REVIEW_RATE_AS_OF_SQL),
    (volumes.detection_volume_cube, volumes.DETECTION_VOLUME_CUBE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(query(spark, path), path, sql)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_delay_quantiles_err_by_less_than_one_percent(spark, request, folder):
    path = request.getfixturevalue(folder)
    delays = defaultdict(list)
    for location, day, delay in duck_rows(path, summaries.DELAYS_SQL):
        delays[location, day].append(delay)
        delays[location, None].append(delay)
    found = summaries.arrival_delay_quantiles(spark, path).collect()
    assert {(r[LOCATION_ID], r.detection_day) for r in found} == set(delays) and len(found) == len(delays)
    for r in found:
        exact = np.array(delays[r[LOCATION_ID], r.detection_day])
        assert r.detections == len(exact)
        for name, q in summaries.QUANTILES.items():
            assert (exact < r[name]).mean() <= q + 0.01 and (exact <= r[name]).mean() >= q - 0.01


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_overlap_errs_by_less_than_five_percent(spark, request, folder):
    path = request.getfixturevalue(folder)
    exact = {row[0]: row[1:] for row in duck_rows(path, summaries.OVERLAP_SQL)}
    found = {r[0]: r[1:] for r in summaries.feed_overlap_estimate(spark, path).collect()}
    assert found.keys() == exact.keys()
    for location, (*counts, total) in exact.items():
        assert all(abs(got - want) <= 0.05 * total for got, want in zip(found[location], counts))


def test_large_overlaps_are_estimated(spark):
    ids = spark.range(400_000).selectExpr("1L geographical_location_oid", "id detection_oid")
    stored = summaries.id_summaries(ids.where("detection_oid < 250000"))
    row = summaries.overlap_with_table(ids.where("detection_oid >= 150000"), stored).first()
    assert row[1:] == pytest.approx((250_000, 250_000, 100_000), abs=0.05 * 400_000)


def cheapest_split(counts):
    def cost(part):
        return 10 - (2 * sum(part) * math.log(sum(part) / len(part)) if sum(part) else 0)

    days = len(counts)
    splits = [[0, *cuts] for k in range(days) for cuts in itertools.combinations(range(1, days), k)]
    costs = [sum(cost(counts[a:b]) for a, b in zip(s, [*s[1:], days])) for s in splits]
    return min((len(s), s) for s, c in zip(splits, costs) if c <= min(costs) + 1e-6)[1]


def test_periods_equal_the_cheapest_of_all_splits():
    draw = np.random.default_rng(6)
    rows = [draw.poisson(np.repeat(draw.integers(0, 60, 3), 3)) for _ in range(40)]
    rows += [np.zeros(9, int), np.full(9, 7), np.array([0, 0, 0, 50, 0, 0, 0, 50, 0]), np.arange(9) * 30]
    assert volumes.split_periods(np.array(rows, float)) == [cheapest_split(row.tolist()) for row in rows]


def test_shifts_are_found_and_steady_volume_has_none(spark, sf001):
    daily = [(1, day, 20 if day < 10 else 90) for day in range(28)] + [(2, day, 30 + day % 3) for day in range(28)]
    found = volumes.change_points(spark.createDataFrame(daily, f"{LOCATION_ID} long, day int, detections long"),
                                  dt.date(2026, 3, 2), 28).collect()
    assert sorted(tuple(r) for r in found) == [
        (1, dt.date(2026, 3, 2), dt.date(2026, 3, 11), 200, 20.0), (1, dt.date(2026, 3, 12), dt.date(2026, 3, 29), 1620, 90.0),
        (2, dt.date(2026, 3, 2), dt.date(2026, 3, 29), 867, 867 / 28)]


def test_periods_cover_all_days_and_detections(spark, sf001):
    from sightrank.plans.activity import REPORTING_END_MS, REPORTING_START_MS
    from sightrank.plans.sql import SURVIVORS_CTE

    found = defaultdict(list)
    for r in volumes.volume_change_points(spark, sf001).collect():
        found[r[LOCATION_ID]].append(r)
    exact = dict(duck_rows(sf001, f"""WITH {SURVIVORS_CTE} SELECT geographical_location_oid, count(*) FROM survivors
        WHERE timestamp_detected >= {REPORTING_START_MS} AND timestamp_detected < {REPORTING_END_MS} GROUP BY 1"""))
    assert {location: sum(r.detections for r in rows) for location, rows in found.items()} == exact
    assert all(sum((r.period_end - r.period_start).days + 1 for r in rows) == 28 for rows in found.values())
