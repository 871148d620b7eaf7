"""Application classifier and flow clusters: held-out accuracy and geometry."""

from __future__ import annotations

import math

from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from flowlens import jobs
from flowlens.plans import models


def test_classifier_beats_majority_on_held_out_flows(spark, sf01):
    flows = jobs.raw_flows(spark, sf01).withColumn("label", models.application_label())
    labelled = flows.where("label IS NOT NULL")
    fold = F.pmod(F.xxhash64("flow_key"), F.lit(5))
    train, test = labelled.where(fold != 0), labelled.where(fold == 0)
    model, labels = models.train_app_classifier(train)
    scored = models.predict_app(model, labels, test)
    accuracy = scored.select(F.avg((F.col("label") == F.col("predicted_protocol"))
                                   .cast("double"))).first()[0]
    majority = test.groupBy("label").count().agg(F.max("count")).first()[0] / test.count()
    assert accuracy >= 0.85 and accuracy > majority + 0.3


def test_classifier_labels_every_flow(spark, odd):
    raw = jobs.raw_flows(spark, odd)
    out = jobs.flow_app_classifier(spark, odd)
    assert out.count() == raw.count()
    assert out.where("app_label IS NULL").count() == 0
    assert out.where("is_predicted").count() == raw.where(
        "application_protocol IS NULL OR trim(application_protocol) = ''").count()
    kept = out.where("NOT is_predicted").where(
        "app_label <> upper(trim(application_protocol))").count()
    assert kept == 0


def test_clusters_assign_nearest_centre(spark, sf01):
    out = jobs.flow_clusters(spark, sf01)
    rows = out.collect()
    assert len(rows) == jobs.raw_flows(spark, sf01).count()
    sizes = {}
    for r in rows:
        sizes[r.cluster] = sizes.get(r.cluster, 0) + 1
        assert r.distance >= 0
    assert all(r.cluster_flows == sizes[r.cluster] for r in rows)
    assert all(r.unusual == (sizes[r.cluster] < 0.01 * len(rows)) for r in rows)


def test_cluster_distance_is_to_nearest_centre(spark, sf01):
    flows = jobs.raw_flows(spark, sf01)
    scaled, model = models.fit_clusters(flows)
    centres = [list(c) for c in model.clusterCenters()]
    points = {r.flow_key: list(r.v) for r in
              scaled.select("flow_key", vector_to_array("features").alias("v")).collect()}
    out = models.flow_clusters(flows)
    for r in out.limit(300).collect():
        d = [math.dist(points[r.flow_key], c) for c in centres]
        assert math.isclose(r.distance, d[r.cluster], rel_tol=1e-9, abs_tol=1e-9)
        assert d[r.cluster] <= min(d) + 1e-9
