"""Values of the integrity report, the rejected files and the landed fetches."""

import json

from oracle import duck_rows
from skyfold.plans import ingest, layers


def test_stored_history_keeps_the_version_rules(spark, data_dir):
    # A replay never breaks a rule in a location that it loaded.
    replayed = layers.replayed_history(spark, data_dir).read()
    before = {tuple(r[:2]) for r in layers.scd2_integrity_check(spark, data_dir).select("country", "region").collect()}
    after = {tuple(r) for r in layers.scd2.integrity_violations(replayed).select("country", "region").collect()}
    assert after <= before


def test_landed_fetches(spark, data_dir):
    def single(body):
        try:
            return [json.loads(body or "")]
        except ValueError:
            return []

    rows = duck_rows(data_dir, "SELECT response_id, place_id, dt, status_code, body FROM api_responses")[1]
    good = {r[0]: (*r[1:3], single(r[4])[0]) for r in rows if r[3] and 200 <= r[3] < 300 and single(r[4])}
    landed = ingest.land_documents(spark, data_dir).collect()
    assert {r["response_id"]: json.loads(r["content"]) for r in landed} == {k: v[2] for k, v in good.items()}
    outcomes = {r["response_id"]: r for r in ingest.fetch_forecasts(spark, data_dir).collect()}
    assert len(outcomes) == len(rows)
    names = {k: f"forecast_details_{day}_{place}_{k}.json" for k, (place, day, _) in good.items()}
    assert {k: r["landed_name"] for k, r in outcomes.items() if r["status"] == "Success"} == names
    assert all(r["landed_name"] is None for k, r in outcomes.items() if k not in good)
