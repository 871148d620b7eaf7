"""Learned views of flows: application classifier and traffic clusters.

Both use Spark MLlib estimators, which train with distributed aggregations
over the whole table (tree histograms, k-means partial sums). Features are
built with built-in expressions; missing statistics become zero, and
heavy-tailed counts, sizes and times are compressed with ``log1p``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions import safe_ratio

# Flow statistics used as features; all are per-flow numbers.
LOG_FEATURES = ("pktTotalCount", "octetTotalCount", "min_ps", "max_ps", "avg_ps",
                "std_dev_ps", "flowDuration", "min_piat", "max_piat", "avg_piat")
PORT_FEATURES = ("src_port", "dst_port", "proto")


def flow_features(flows: DataFrame) -> DataFrame:
    """Numeric feature columns ``f_*`` for every flow."""
    cols = {f"f_{c}": F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)),
                                          F.lit(0.0))) for c in LOG_FEATURES}
    cols.update({f"f_{c}": F.coalesce(F.col(c).cast("double"), F.lit(-1.0))
                 for c in PORT_FEATURES})
    cols["f_bytes_per_packet"] = F.coalesce(
        F.log1p(safe_ratio("octetTotalCount", "pktTotalCount")), F.lit(0.0))
    cols["f_well_known_port"] = F.least("f_src_port", "f_dst_port").between(0, 1023).cast("double")
    return flows.withColumns(cols)


def _feature_names(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith("f_") and c[2:] in
            (*LOG_FEATURES, *PORT_FEATURES, "bytes_per_packet", "well_known_port")]


def application_label(col="application_protocol"):
    """Application label with case and outer spaces folded; NULL for a blank one."""
    return F.nullif(F.upper(F.trim(F.col(col))), F.lit(""))


def train_app_classifier(labelled: DataFrame, trees: int = 20, depth: int = 10, seed: int = 7):
    """Fit the classifier on flows whose ``label`` column is set."""
    features = flow_features(labelled)
    indexer = StringIndexer(inputCol="label", outputCol="label_index",
                            handleInvalid="skip").fit(features)
    assembler = VectorAssembler(inputCols=_feature_names(features), outputCol="features")
    forest = RandomForestClassifier(labelCol="label_index", featuresCol="features",
                                    numTrees=trees, maxDepth=depth, seed=seed)
    fitted = forest.fit(assembler.transform(indexer.transform(features)))
    return PipelineModel(stages=[assembler, fitted]), indexer.labelsArray[0]


def predict_app(model, labels, flows: DataFrame) -> DataFrame:
    """Add ``predicted_protocol`` and its ``confidence`` to flows."""
    scored = model.transform(flow_features(flows))
    scored = IndexToString(inputCol="prediction", outputCol="predicted_protocol",
                           labels=labels).transform(scored)
    return scored.withColumn("confidence", F.array_max(vector_to_array("probability")))


def flow_app_classifier(flows: DataFrame, trees: int = 20, depth: int = 10) -> DataFrame:
    """Label every flow's application, predicting it where the export has none.

    Trained on all flows that carry an application label (folded to upper
    case, trimmed); ``is_predicted`` marks flows whose label comes from the
    model.
    """
    with_label = flows.withColumn("label", application_label())
    model, labels = train_app_classifier(with_label.where(F.col("label").isNotNull()), trees, depth)
    scored = predict_app(model, labels, with_label)
    return scored.select(
        "flow_key", "src_ip", "dst_ip", "dst_port", "proto", "application_protocol",
        F.coalesce("label", "predicted_protocol").alias("app_label"),
        "predicted_protocol", F.col("confidence").cast("double").alias("confidence"),
        F.col("label").isNull().alias("is_predicted"))


def fit_clusters(flows: DataFrame, k: int = 8, seed: int = 11):
    """Standardised features of every flow and a k-means model fitted on them."""
    features = flow_features(flows)
    names = [f"f_{c}" for c in LOG_FEATURES] + ["f_bytes_per_packet"]
    assembled = VectorAssembler(inputCols=names, outputCol="raw_features").transform(features)
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True).fit(assembled)
    scaled = scaler.transform(assembled)
    training = scaled.select("features").persist(StorageLevel.MEMORY_AND_DISK)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(training)
    training.unpersist()
    return scaled, model


def flow_clusters(flows: DataFrame, k: int = 8, seed: int = 11, rare_share: float = 0.01) -> DataFrame:
    """Cluster flows on size and timing statistics and flag unusual groups.

    Features are standardised; k-means assigns each flow to a cluster.
    ``distance`` is the flow's distance to its cluster centre, ``cluster_flows``
    the cluster's size and ``unusual`` marks clusters holding less than
    ``rare_share`` of all flows. Centres are ``k`` rows, joined by broadcast.
    """
    scaled, model = fit_clusters(flows, k, seed)
    spark = flows.sparkSession
    centres = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())],
        "cluster int, centre array<double>")
    assigned = model.transform(scaled).withColumn("vec", vector_to_array("features"))
    sq = F.aggregate(F.zip_with("vec", "centre", lambda a, b: (a - b) * (a - b)), F.lit(0.0),
                     lambda acc, x: acc + x)
    placed = assigned.join(F.broadcast(centres), "cluster").withColumn("distance", F.sqrt(sq))
    sizes = placed.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_flows"))
    total = flows.select(F.count(F.lit(1))).scalar()
    out = placed.join(F.broadcast(sizes), "cluster")
    return out.select("flow_key", "src_ip", "dst_ip", "proto", "application_protocol",
                      "cluster", "distance", "cluster_flows",
                      (F.col("cluster_flows") < F.lit(rare_share) * total).alias("unusual"))
