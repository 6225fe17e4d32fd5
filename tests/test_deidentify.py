"""Released documents keep their signals and lose their patients; names and ids here are made up."""

import json
import os
from datetime import datetime

import pytest
from waveshape.operators.deidentify import deidentified, release_documents

SECRET = b"made up for this test"


def test_secret_and_equal_content(spark, tmp_path):
    one = '{"resourceType": "Observation", "id": "a", "status": "final", "subject": {"reference": "Patient/x", "display": "Jo Doe"}, "code": {"a": 1, "b": [1.50]}}'
    two = '{"code":{"b":[1.50],"a":1},"status":"final","subject":{"reference":"Patient/x"},"text":"Jo","id":"a","resourceType":"Observation"}'
    docs = spark.createDataFrame([(1, None, one), (2, None, two), (3, None, "{")], "doc_id long, received_at timestamp, body string")
    frame = deidentified(docs, SECRET)
    rows = frame.collect()
    assert len(rows) == 2 and rows[0].body == rows[1].body and "Jo" not in rows[0].body
    assert sorted(rows) == sorted(deidentified(docs, SECRET).collect()) and rows[0].person != deidentified(docs, b"x").first().person
    assert SECRET.decode() not in frame._jdf.queryExecution().toString()
    release_documents(docs, str(tmp_path / "release"), SECRET)
    assert [r.value for r in spark.read.text(str(tmp_path / "release")).collect()] == [rows[0].body] * 2
    with pytest.raises(ValueError):
        deidentified(docs, b"")
