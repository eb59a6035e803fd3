"""Rankings equal a brute-force computation on random small tables."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sightrank.functions.columns import frequency_order, pair_order
from sightrank.operators import dedup, joins, ranking
from sightrank.schemas import DETECTION_SCHEMA, LOCATION_SCHEMA

# Few distinct values, so that ids repeat, items conflict and ties are common.
row = st.tuples(
    st.sampled_from([1, 2, 3, -9223372036854775808, 9223372036854775807]),
    st.integers(0, 3),
    st.integers(0, 12),
    st.sampled_from(["a", "b", "B", "a ", "é", "é", ""]),
    st.integers(-2, 2),
)


def brute_counts(rows):
    best = {}
    for loc, cam, i, item, ts in rows:
        key = (loc, i)
        cand = (ts, cam, item.encode("utf-8"), item)
        if key not in best or cand[:3] < best[key][:3]:
            best[key] = cand
    counts = {}
    for (loc, _), (_, _, _, item) in best.items():
        counts[(loc, item)] = counts.get((loc, item), 0) + 1
    return counts


def brute_top_global(rows, n):
    counts = brute_counts(rows)
    order = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0][0], kv[0][1].encode("utf-8")))
    return [(loc, item, c, r + 1) for r, ((loc, item), c) in enumerate(order[:n])]


def brute_top_local(rows, n):
    counts = brute_counts(rows)
    out = []
    for loc in {k[0] for k in counts}:
        items = sorted(((item, c) for (l2, item), c in counts.items() if l2 == loc),
                       key=lambda ic: (-ic[1], ic[0].encode("utf-8")))
        out += [(loc, item, c, r + 1) for r, (item, c) in enumerate(items[:n])]
    return sorted(out)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, max_size=40), n=st.integers(0, 6))
def test_rankings_match_brute_force(spark, rows, n):
    df = spark.createDataFrame(rows, DETECTION_SCHEMA)
    counts = ranking.count_items(dedup.dedup_detections(df))
    got_global = [tuple(r) for r in ranking.top_n(counts, n, pair_order()).orderBy("item_rank").collect()]
    assert got_global == brute_top_global(rows, n)
    local = ranking.top_n_per_group(counts, ["geographical_location_oid"], n,
                                    frequency_order("detection_count", "item_name"))
    assert sorted(tuple(r) for r in local.collect()) == brute_top_local(rows, n)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, max_size=30),
       dims=st.lists(st.tuples(st.sampled_from([1, 2, 4]), st.sampled_from(["x", "y", "Y "])), max_size=6))
def test_lookup_join_never_adds_rows(spark, rows, dims):
    facts = spark.createDataFrame(rows, DETECTION_SCHEMA)
    dim = joins.unique_dimension(spark.createDataFrame(dims, LOCATION_SCHEMA))
    joined = joins.lookup_join(facts, dim).collect()
    known = {k for k, _ in dims}
    assert len(joined) == sum(1 for r in rows if r[0] in known)
    names = {}
    for k, v in dims:
        names[k] = max(names.get(k, v), v, key=lambda s: s.encode("utf-8"))
    assert all(r.geographical_location == names[r.geographical_location_oid] for r in joined)
