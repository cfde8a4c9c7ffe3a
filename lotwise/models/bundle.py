"""Save and load model bundles: a trained model plus everything needed for inference."""

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession

from lotwise.models.layout import Layout
from lotwise.operators.encoding import Vocabulary
from lotwise.operators.features import (
    FeatureSpec,
    calendar_features,
    serving_vocabulary,
    site_features,
)
from lotwise.sources import files

_MANIFEST = "manifest.json"
_MODEL_TYPES = {
    cls.__name__: cls for cls in (GBTRegressionModel, RandomForestRegressionModel)
}


@dataclass(frozen=True)
class Bundle:
    """A tree ensemble with its feature order, label encodings and holiday calendar."""

    model: GBTRegressionModel | RandomForestRegressionModel
    spec: FeatureSpec
    layout: Layout
    vocabulary: Vocabulary
    holidays: Sequence[date]

    def trained_sites(self) -> DataFrame:
        """Return the ``carpark_id`` of each car park that had feature rows at training time."""
        site_labels_df = serving_vocabulary(self.vocabulary, self.spec).of("carpark_id")
        return site_labels_df.selectExpr("label AS carpark_id")

    def site_features(self, sites_df: DataFrame) -> DataFrame:
        """Encode ``sites_df`` with the label encodings used to train this model."""
        return site_features(sites_df, serving_vocabulary(self.vocabulary, self.spec))

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add the unrounded ``prediction`` to rows that have all feature columns."""
        return self.model.transform(self.layout.add_vector(features_df)).drop(
            "features"
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` to rows with only ``site_features``, ``timestamp`` and ``lag_24``."""
        scored_df = self.score(calendar_features(df, holidays=self.holidays))
        return scored_df.select(*df.columns, "prediction")


def has_bundle(spark: SparkSession, bundle_dir: str) -> bool:
    """Return whether a complete bundle has been published in ``bundle_dir``."""
    return files.exists(spark, f"{bundle_dir}/{_MANIFEST}")


def save_bundle(spark: SparkSession, bundle: Bundle, bundle_dir: str) -> None:
    """Publish a bundle, superseding the previous version.

    Artifacts are written to a new version directory, and the manifest pointing to it is swapped in
    last. Readers never see a partial bundle, and those still using the previous version can finish.
    """
    version = f"versions/{uuid.uuid4().hex}"
    bundle.model.save(f"{bundle_dir}/{version}/model")
    bundle.vocabulary.labels.write.parquet(f"{bundle_dir}/{version}/vocabulary")
    bundle.trained_sites().write.parquet(f"{bundle_dir}/{version}/trained_sites")
    manifest = {
        "version": version,
        "model_type": type(bundle.model).__name__,
        "spec": asdict(bundle.spec),
        "layout": asdict(bundle.layout),
        "code_counts": dict(bundle.vocabulary.sizes),
        "holidays": [day.isoformat() for day in bundle.holidays],
    }
    staging_path = f"{bundle_dir}/{version}/{_MANIFEST}"
    files.write_text(spark, staging_path, json.dumps(manifest, indent=2))
    files.move_file(spark, staging_path, f"{bundle_dir}/{_MANIFEST}")


def load_bundle(spark: SparkSession, bundle_dir: str) -> Bundle:
    """Load the latest published bundle from ``bundle_dir``."""
    if not has_bundle(spark, bundle_dir):
        raise FileNotFoundError(f"No model has been published in {bundle_dir}.")
    manifest = json.loads(files.read_text(spark, f"{bundle_dir}/{_MANIFEST}"))
    version_dir = f"{bundle_dir}/{manifest['version']}"
    overrides = {"columns": tuple(manifest["spec"]["columns"])}
    return Bundle(
        model=_MODEL_TYPES[manifest["model_type"]].load(f"{version_dir}/model"),
        spec=FeatureSpec(**manifest["spec"] | overrides),
        layout=Layout(**manifest["layout"] | overrides),
        vocabulary=Vocabulary(
            spark.read.parquet(f"{version_dir}/vocabulary"), manifest["code_counts"]
        ),
        holidays=[date.fromisoformat(day) for day in manifest["holidays"]],
    )
