"""Past states of contracts and foreseen likes against plain Python over the same rows."""

import datetime as dt

from haulwise.plans import lifecycle, matching


def expected_versions(freights, changes):
    found = set()
    for f in freights:
        log = sorted((c for c in changes if c.freight_id == f.id), key=lambda c: (c.created_at, c.id))
        version, last = 0, None
        for at in sorted({f.created_at, *[c.created_at for c in log if c.created_at > f.created_at]}):
            state = []
            for field, (kind, _) in lifecycle.VERSIONED.items():
                own = [c for c in log if c.key == field]
                past = [c for c in own if c.created_at <= at]
                state.append(past[-1][f"new_{kind}"] if past else own[0][f"old_{kind}"] if own else f[field])
            if version == 0 or state != last:
                version, last = version + 1, state
                found.add((f.id, version, at, *state))
    return found


def check_versions(spark, folder):
    fields = set(lifecycle.VERSIONED)
    freights = spark.read.parquet(f"{folder}/freights.parquet").filter("id % 7 = 0").collect()
    log = lifecycle.typed_changes(spark.read.parquet(f"{folder}/freight_histories.parquet").filter("freight_id % 7 = 0")).filter("ok")
    by_freight = {}
    for c in log.collect():
        if c.key in fields:
            by_freight.setdefault(c.freight_id, []).append(c)
    expected = set().union(*[expected_versions([f], by_freight.get(f.id, [])) for f in freights])
    found = [r for r in lifecycle.contract_versions_job(spark, folder).collect() if r.contract_id % 7 == 0]
    assert {(*r[:3], *r[4:]) for r in found} == expected and len(found) == len(expected)
    begins = {(r.contract_id, r.version): r.valid_from for r in found}
    assert all(r.valid_to == begins.get((r.contract_id, r.version + 1)) for r in found)


def test_contract_versions(spark, sf001, odd):
    check_versions(spark, sf001)
    check_versions(spark, odd)


def test_a_change_to_null_is_a_version(spark):
    day = lambda k: dt.datetime(2025, 1, k)
    freights = spark.createDataFrame([(1, 300, 5, 10, day(9), None, day(2))],
                                     "id long, status int, driver_id long, price long, start_at timestamp_ntz, end_at timestamp_ntz, created_at timestamp_ntz")
    log = [(1, "driver_id", None, 4, 1), (2, "driver_id", 4, None, 3), (3, "driver_id", None, 5, 4), (4, "status", 100, 100, 6), (5, "status", 100, 300, 7)]
    changes = spark.createDataFrame([(1, i, key, old, new, None, None, day(at)) for i, key, old, new, at in log],
                                    "freight_id long, id long, key string, old_int long, new_int long, old_at timestamp_ntz, new_at timestamp_ntz, created_at timestamp_ntz")
    found = lifecycle.build_contract_versions(freights, changes).orderBy("version").collect()
    assert [(r.valid_from.day, r.valid_to and r.valid_to.day, r.driver_id, r.status) for r in found] == [
        (2, 3, 4, 100), (3, 4, None, 100), (4, 7, 5, 100), (7, None, 5, 300)]


def test_backtest_of_recommendations(spark, sf001):
    before, after = dt.datetime(2025, 1, 1), dt.datetime(2025, 9, 1)
    likes = [(d, c, 5 if c % 3 == d % 3 else 1, before) for d in range(30) for c in range(40) if (d + c) % 4]
    likes += [(d, c, 5, after) for d in range(31) for c in range(42) if c % 3 == d % 3]
    ratings = spark.createDataFrame([(1, d, c, "driver", rating, at) for d, c, rating, at in likes],
                                    "freight_id long, driver_id long, company_id long, rater string, rating int, created_at timestamp_ntz")
    found = {r.model: r for r in matching.build_recommender_backtest(ratings).collect()}
    pairs = [(d, c) for d, c, _, at in likes if at == after and d < 30 and c < 40]
    score = {c: sum((1 if r == 5 else -1) for _, k, r, at in likes if k == c and at == before) for c in range(40)}
    top = sorted(score, key=lambda c: (-score[c], c))[:10]
    assert (found["popular"].drivers, found["popular"].pairs) == (found["learned"].drivers, found["learned"].pairs) == (len({d for d, _ in pairs}), len(pairs))
    assert found["popular"].hits == sum(c in top for _, c in pairs) < found["learned"].hits
    nothing = matching.build_recommender_backtest(ratings.limit(0)).collect()
    assert sorted((r.model, r.pairs, r.hits, r.hit_rate) for r in nothing) == [("learned", 0, 0, None), ("popular", 0, 0, None)]
    assert matching.recommender_backtest_job(spark, sf001).count() == 2
