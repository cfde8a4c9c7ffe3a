"""Categorical feature encoding for planning areas, agencies and car parks."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, lit, struct, zeroifnull

from lotwise.operators.joins import lookup_join
from lotwise.operators.ordering import add_row_numbers

# Maps each categorical column to its label-encoded output column.
CODE_COLUMNS = {
    "area": "area_encoded",
    "agency": "agency_encoded",
    "carpark_id": "carpark_encoded",
}


@dataclass(frozen=True)
class Vocabulary:
    """Lookup table of ``feature``, ``code``, ``label`` and ``readings``, with feature cardinalities.

    Stored as a DataFrame rather than a list in the model, as it grows with the number of car parks.
    """

    labels: DataFrame
    sizes: Mapping[str, int]

    def of(self, feature: str) -> DataFrame:
        """Return the label rows for ``feature``."""
        return self.labels.filter(col("feature") == feature)

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the three encoded columns. Unseen areas and agencies get 0; unseen sites get null."""
        for feature, encoded_col in CODE_COLUMNS.items():
            # Wrap the join key in a struct for a null-safe join: null struct fields compare equal.
            codes_df = self.of(feature).select(
                struct("label").alias("_label"), col("code").alias(encoded_col)
            )
            keyed_df = df.withColumn("_label", struct(col(feature).alias("label")))
            df = lookup_join(
                keyed_df, codes_df, "_label", table_rows=self.sizes[feature]
            ).drop("_label")
        return df.fillna(0, ["area_encoded", "agency_encoded"])


def fit_label_encoding(df: DataFrame) -> Vocabulary:
    """Assign zero-based codes to each feature's distinct values in code point order, nulls last."""
    features = list(CODE_COLUMNS)
    counts_df = (
        df.groupBy(*features)
        .count()
        .unpivot("count", features, "feature", "label")
        .groupBy("feature", "label")
        .agg(F.sum("count").alias("readings"))
    )
    labels_df = add_row_numbers(
        counts_df, [asc_nulls_last("label")], within=["feature"]
    ).select(
        "feature", (col("position") - 1).cast("int").alias("code"), "label", "readings"
    )
    cardinalities = dict(labels_df.groupBy("feature").count().collect())
    return Vocabulary(
        labels_df, {feature: cardinalities.get(feature, 0) for feature in features}
    )


def assemble_features(
    df: DataFrame, feature_cols: Sequence[str], site_count: int = 0
) -> DataFrame:
    """Add a sparse ``features`` vector: ``feature_cols`` in order, then the one-hot car park.

    Missing columns and null values default to 0. The one-hot encoding is all zeros where
    ``carpark_encoded`` is null.
    """
    feature_exprs = (
        zeroifnull(name) if name in df.columns else lit(0) for name in feature_cols
    )
    input_cols = [f"_feature_{index}" for index in range(len(feature_cols))]
    prepared_df = df.withColumns(dict(zip(input_cols, feature_exprs, strict=True)))
    if site_count:
        # Map unseen sites to an extra final category, which the encoder represents as all zeros.
        site_metadata = {"ml_attr": {"type": "nominal", "num_vals": site_count + 1}}
        site_index = coalesce("carpark_encoded", lit(site_count)).cast("double")
        prepared_df = prepared_df.select(
            "*", site_index.alias("_site", metadata=site_metadata)
        )
        encoder = OneHotEncoder(inputCol="_site", outputCol="_indicators")
        prepared_df = encoder.fit(prepared_df).transform(prepared_df)
        input_cols.append("_indicators")
    assembled_df = VectorAssembler(
        inputCols=input_cols, outputCol="features"
    ).transform(prepared_df)
    # Clear the assembler's per-indicator metadata, which would otherwise be copied into every file.
    return assembled_df.select(*df.columns, "features").withMetadata(
        "features", {"ml_attr": {}}
    )
