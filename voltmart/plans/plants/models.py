"""Models that impute missing values in the plant register: plant type and net capacity.

Every fifth plant id is held out of training, so each result shows how well its model performs on unseen plants.
Each model is saved to a new folder and never overwrites an earlier one.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, split

from voltmart.functions.text import fold_name, parse_number
from voltmart.operators.joins import lookup_join
from voltmart.plans.plants.concepts import GROSS_MW, NET_MW
from voltmart.plans.plants.sheets import get_plants_with_attributes
from voltmart.sources.extracts import Sources

_HOLDOUT_EXPR = "id_central % 5 = 0 as held_out"
# Types with fewer training plants fall back to the overall ratio.
MIN_PLANTS_PER_TYPE = 3
# Feature hashing uses every word without collecting a vocabulary. Most buckets are empty, so smoothing is kept low.
_WORD_CELLS, _SMOOTHING = 2**15, 0.02


def build_description_features(sources: Sources) -> DataFrame:
    """Return each plant's ``known_type``, if it is in the catalog, and its description tokenised into ``words``."""
    types = (
        sources["centrales_tipos"]
        .selectExpr("id_centraltipo", "id_centraltipo as known_type")
        .distinct()
    )
    joined = lookup_join(
        sources["centrales"].filter("id_central is not null"), types, "id_centraltipo"
    )
    plants = joined.groupBy("id_central").agg(
        expr("min(known_type) as known_type"),
        expr("nvl(min(centraldescripcion), '') as text"),
    )
    return plants.select(
        "id_central",
        "known_type",
        expr(_HOLDOUT_EXPR),
        split(fold_name("text"), " ").alias("words"),
    )


def classify_types(plants: DataFrame, model_path: str) -> DataFrame:
    """Train a naive Bayes model on :func:`build_description_features`, then save and reload it to predict plant types."""
    training_data = plants.filter("known_type is not null and not held_out")
    if training_data.isEmpty():
        predictions = plants.withColumn("predicted_type", lit(None))
    else:
        indexer = StringIndexer(inputCol="known_type", outputCol="label").fit(
            training_data
        )
        stages = [
            HashingTF(inputCol="words", outputCol="features", numFeatures=_WORD_CELLS),
            NaiveBayes(smoothing=_SMOOTHING),
            IndexToString(
                inputCol="prediction", outputCol="predicted_type", labels=indexer.labels
            ),
        ]
        Pipeline(stages=stages).fit(indexer.transform(training_data)).save(model_path)
        predictions = PipelineModel.load(model_path).transform(plants)
    return predictions.selectExpr(
        "id_central",
        "known_type",
        "held_out",
        "bigint(predicted_type) as predicted_type",
    )


def build_capacity_features(sources: Sources) -> DataFrame:
    """Return plants with positive gross power, along with their type and net capacity (null if unparseable)."""
    plants = get_plants_with_attributes(sources, gross_mw=GROSS_MW, net_mw=NET_MW)
    plants = plants.withColumns(
        {name: parse_number(name) for name in ("gross_mw", "net_mw")}
    )
    return plants.filter("gross_mw > 0").selectExpr(
        "id_central", "id_centraltipo", "gross_mw", "net_mw", _HOLDOUT_EXPR
    )


def impute_net_capacity(plants: DataFrame, model_path: str) -> DataFrame:
    """Fit net-to-gross ratios on :func:`build_capacity_features`, then save and reload them to predict net capacity.

    The model is the median ratio per type, which is robust to misplaced decimal separators on some sheets.
    """
    training_data = plants.filter("net_mw > 0 and not held_out")
    ratios = training_data.rollup("id_centraltipo").agg(
        expr("grouping(id_centraltipo) = 1 as all_types"),
        expr("count(*) as plants"),
        expr("percentile_approx(double(net_mw) / double(gross_mw), 0.5) as ratio"),
    )
    ratios.filter(f"all_types or plants >= {MIN_PLANTS_PER_TYPE}").write.parquet(
        model_path
    )

    model = plants.sparkSession.read.schema(ratios.schema).parquet(model_path)
    plants_with_ratio = lookup_join(
        plants,
        model.filter("not all_types").select("id_centraltipo", "ratio"),
        "id_centraltipo",
    )
    ratio = coalesce("ratio", model.filter("all_types").select("ratio").scalar())
    predicted_mw = (col("gross_mw") * ratio).alias("predicted_mw")
    return plants_with_ratio.select(
        "id_central", "gross_mw", "net_mw", "held_out", predicted_mw
    )
