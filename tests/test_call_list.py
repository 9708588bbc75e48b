"""The call list and the comparison of models, against plain Python over their scores."""

from collections import defaultdict

from attrition.plans import monitoring
from attrition.sources.catalog import load_catalog, serving_model
from attrition.sources.tables import read_table
from attrition.streaming.requests import score_request_table


def test_models_against_the_serving_one(spark, odd_dir):
    models = load_catalog(spark, odd_dir)
    requests = read_table(spark, odd_dir, "score_requests").where("request_id % 20 = 0").cache()
    serving = serving_model(models)
    votes = {m.model_id: {r.request_id: (r.received_at.date(), r.prediction) for r in score_request_table(requests, m).collect()}
             for m in (serving, models[0])}
    want = defaultdict(lambda: [0, 0, 0])
    for request, (day, vote) in votes[models[0].model_id].items():
        base = votes[serving.model_id][request][1]
        want[day] = [a + b for a, b in zip(want[day], (1, (vote, base) == (1, 0), (vote, base) == (0, 1)))]
    got = monitoring.model_disagreement(requests, models).where(f"model_id = {models[0].model_id}").collect()
    assert {r.day: [r.requests, r.model_only, r.serving_only] for r in got} == dict(want)
