"""Pipeline stages that impute, scale, encode and assemble features.

Each estimator is fitted with distributed aggregations. Each fitted model transforms rows independently,
supports streaming DataFrames, and is persisted with its pipeline.
"""

from collections.abc import Iterable
from itertools import accumulate
from posixpath import join

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_position,
    array_repeat,
    coalesce,
    concat,
    from_json,
    lit,
    posexplode,
    size,
    struct,
    to_json,
    unwrap_udt,
)
from pyspark.sql.types import StructType

from cornerwise.functions.missing import number_sql
from cornerwise.functions.text import string_array_literal
from cornerwise.operators.column_stats import level_counts, scaling_statistics
from cornerwise.operators.skew import lookup_join
from cornerwise.operators.timelines import prior_count, add_prior_aggregates
from cornerwise.schemas import quoted, make_unique_name
from cornerwise.sources.folders import materialize
from cornerwise.sources.tables import create_small_table

# Maximum number of levels inlined into an assembler's query plan. Larger vocabularies use a lookup join.
INLINE_LEVELS = 1_000

# Features computed as red minus blue over career columns that are already scaled.
MATCHUP_FEATURES = {
    "reach_advantage": "reach_cm",
    "strike_accuracy_diff": "significant_strike_accuracy",
    "takedown_accuracy_diff": "takedown_accuracy",
    "defense_diff": "significant_strike_defense",
}

# Columns added by the classifier. The assembler reads any input columns with these names, then drops them.
USABLE_FEATURES, CHANCES, LEAVES = CLASSIFIER_COLUMNS = (
    "_usable_features",
    "_chances",
    "_leaves",
)


def _group_levels_by_column(
    level_rows: Iterable, names: Iterable[str]
) -> dict[str, list[str]]:
    """Group `level_counts` rows into a list of levels per column, sorted by code point."""
    return {
        name: sorted(row.level for row in level_rows if row.column_name == name)
        for name in names
    }


class _BaseStage(HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    def __init__(self, **params):
        super().__init__()
        self._set(**params)


class MedianScaler(_BaseStage, Estimator):
    """Imputes missing values with the exact median, then scales to mean 0 and population standard deviation 1.

    MLlib's built-in stages would use the lower of the two middle values and the sample standard deviation.
    """

    def _fit(self, df: DataFrame) -> "MedianScalerModel":
        stats_rows = scaling_statistics(df, self.getInputCols()).collect()
        statistics = {
            row.column_name: [row.median, row.mean, row.deviation] for row in stats_rows
        }
        return MedianScalerModel(inputCols=self.getInputCols(), statistics=statistics)


class MedianScalerModel(_BaseStage, Model):
    """Imputes and scales the input columns in place. Columns that were constant at fit time are only centred."""

    statistics = Param(
        Params._dummy(), "statistics", "median, mean and deviation of each column"
    )

    def _transform(self, df: DataFrame) -> DataFrame:
        scaled_cols = {}
        for name, (median, mean, stddev) in self.getOrDefault(self.statistics).items():
            imputed_sql = f"coalesce({number_sql(name)}, double('{median}'))"
            scaled_cols[name] = F.expr(
                f"({imputed_sql} - double('{mean}')) / double('{stddev or 1}')"
            )
        return df.withColumns(scaled_cols)


class _HasFill(Params):
    fill = Param(Params._dummy(), "fill", "the level that stands for null")


class IndicatorEncoder(_BaseStage, _HasFill, Estimator):
    """Learns the levels of string columns for one-hot encoding, treating null as the level `fill`.

    Each level adds a column to the schema, so prefer `FeatureAssembler` for high-cardinality columns.
    """

    def _fit(self, df: DataFrame) -> "IndicatorEncoderModel":
        names = self.getInputCols()
        fill = self.getOrDefault(self.fill)
        levels = _group_levels_by_column(
            level_counts(df.fillna(fill, names), names).collect(), names
        )
        reserved = [
            column
            for column in df.columns
            if column.casefold().startswith(tuple(map(str.casefold, names)))
        ]
        return IndicatorEncoderModel(
            inputCols=names, fill=fill, levels=levels, taken=reserved
        )


class IndicatorEncoderModel(_BaseStage, _HasFill, Model):
    """Replaces each input column with one boolean column per level. Unseen values are false in all of them."""

    levels = Param(Params._dummy(), "levels", "sorted levels of each column")
    taken = Param(
        Params._dummy(),
        "taken",
        "the table's own columns whose names an indicator could get",
    )

    def indicators(self, name: str) -> dict[str, str]:
        """Return a mapping from indicator column name to level for one input column.

        Indicators are named `<column>_<level>`, with underscores appended on a collision with an existing column.
        Spark column names are case-insensitive, so a level that differs from an earlier one only by case collides too.
        """
        mapping = {}
        reserved = self.getOrDefault(self.taken) if self.isSet(self.taken) else []
        for level in self.getOrDefault(self.levels)[name]:
            mapping[make_unique_name(f"{name}_{level}", [*reserved, *mapping])] = level
        return mapping

    def _transform(self, df: DataFrame) -> DataFrame:
        names = self.getInputCols()
        fill = lit(self.getOrDefault(self.fill))
        indicator_cols = [
            (coalesce(name, fill) == level).alias(indicator)
            for name in names
            for indicator, level in self.indicators(name).items()
        ]
        return df.select("*", *indicator_cols).drop(*names)


class FeatureAssembler(_BaseStage, Estimator):
    """Learns the feature vector layout: the input columns, the levels of string columns, and their order."""

    matchupFeatures = Param(
        Params._dummy(), "matchupFeatures", "whether to add the four matchup features"
    )

    def __init__(self, matchupFeatures: bool = True, **params):
        super().__init__(matchupFeatures=matchupFeatures, **params)

    def _fit(self, df: DataFrame) -> "FeatureAssemblerModel":
        dtypes = dict(df.dtypes)
        string_cols = [name for name in self.getInputCols() if dtypes[name] == "string"]
        numeric_cols = [name for name in self.getInputCols() if name not in string_cols]
        requested = MATCHUP_FEATURES if self.getOrDefault(self.matchupFeatures) else {}
        compared = {
            name: col
            for name, col in requested.items()
            if {f"red_{col}", f"blue_{col}"} <= set(numeric_cols)
        }
        common_params = {"inputCols": numeric_cols, "compared": compared}
        level_rows = (
            level_counts(df, string_cols).take(INLINE_LEVELS + 1) if string_cols else []
        )
        if len(level_rows) <= INLINE_LEVELS:
            return FeatureAssemblerModel(
                levels=_group_levels_by_column(level_rows, string_cols), **common_params
            )
        levels_df = level_counts(df, string_cols).drop("row_count")
        table = materialize(
            add_prior_aggregates(
                levels_df, ["column_name"], ["level"], {"pos": prior_count()}
            )
        )
        sizes = dict(table.groupBy("column_name").count().collect())
        return SparseAssemblerModel(
            table,
            sizes={name: sizes.get(name, 0) for name in string_cols},
            **common_params,
        )


def _to_double_array(exprs: Iterable[str]) -> Column:
    return F.expr(
        f"array({', '.join(f'coalesce(nanvl(double({expr}), NULL), 0)' for expr in exprs)})"
    )


def explode_nonzero_indices(
    df: DataFrame, vector_col: str, *passthrough_cols: str
) -> DataFrame:
    """Return `passthrough_cols` and the index `pos` for each non-zero element of a dense or sparse vector.

    Uses a generator and a filter, which support codegen, whereas Spark interprets array lambdas per element.
    """
    unwrapped = unwrap_udt(vector_col)
    exploded_df = df.select(
        *passthrough_cols,
        unwrapped["indices"].alias("indices"),
        posexplode(unwrapped["values"]),
    )
    return exploded_df.filter("col <> 0").select(
        *passthrough_cols, F.expr("coalesce(indices[pos], pos) AS pos")
    )


_FEATURE_NAME_FIELDS = {"pos": "int", "feature": "string"}


class FeatureAssemblerModel(_BaseStage, Model):
    """Adds the matchup features, the `features` array, and its vector equivalent `feature_vector`.

    Features are ordered as numeric and boolean columns, one indicator per level of each string column, then the
    matchup features whose two source columns are both numeric inputs. Trees do not support missing values, so
    these become 0, the mean of a scaled column. Input columns may have any name: all are read before any column
    is added, and their names are then kept in the vector's ML attributes.
    """

    levels = Param(Params._dummy(), "levels", "sorted levels of each text column")
    compared = Param(
        Params._dummy(), "compared", "the career column behind each matchup feature"
    )

    def indicator_places(self) -> range:
        """Return the index range of all indicators within `features`."""
        start = len(self.getInputCols())
        return range(start, start + sum(self._sizes().values()))

    def width(self) -> int:
        """Return the length of `features`."""
        return self.indicator_places().stop + len(self.getOrDefault(self.compared))

    def feature_names(self, spark: SparkSession) -> DataFrame:
        """Return the index and name (`pos, feature`) of each element of `features`."""
        return create_small_table(
            spark, self._names_in_plan().items(), _FEATURE_NAME_FIELDS
        )

    def _sizes(self) -> dict[str, int]:
        return {
            name: len(levels) for name, levels in self.getOrDefault(self.levels).items()
        }

    def _names_in_plan(self) -> dict[int, str]:
        levels = self.getOrDefault(self.levels) if self.isSet(self.levels) else {}
        leading = [
            *self.getInputCols(),
            *(f"{name}_{level}" for name in levels for level in levels[name]),
        ]
        return dict(
            [
                *enumerate(leading),
                *enumerate(
                    self.getOrDefault(self.compared), self.indicator_places().stop
                ),
            ]
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        differences = {
            name: f"red_{col} - blue_{col}"
            for name, col in self.getOrDefault(self.compared).items()
        }
        numbers = _to_double_array(map(quoted, self.getInputCols()))
        assembled_df = self._with_features(
            df, numbers, _to_double_array(differences.values())
        )
        attributes = [
            {"idx": index, "name": name}
            for index, name in self._names_in_plan().items()
        ]
        metadata = {
            "ml_attr": {"attrs": {"numeric": attributes}, "num_attrs": self.width()}
        }
        result_df = assembled_df.withColumns(
            {name: F.expr(difference) for name, difference in differences.items()}
        )
        return result_df.drop(*CLASSIFIER_COLUMNS).withMetadata(
            "feature_vector", metadata
        )

    def _with_features(
        self, df: DataFrame, numbers: Column, differences: Column
    ) -> DataFrame:
        def one_hot(name: str, levels: list[str]) -> Column:
            """One-hot encode by slicing a constant zero-padded array, which supports codegen, unlike a lambda."""
            zeros = array_repeat(lit(0.0), len(levels))
            pos = coalesce(
                array_position(string_array_literal(levels), df[quoted(name)]).cast(
                    "int"
                ),
                lit(0),
            )
            return F.slice(
                concat(zeros, array(lit(1.0)), zeros),
                len(levels) + 2 - pos,
                len(levels),
            )

        indicators = [
            one_hot(name, levels)
            for name, levels in self.getOrDefault(self.levels).items()
        ]
        dense_df = df.withColumn("features", concat(numbers, *indicators, differences))
        return dense_df.withColumn("feature_vector", array_to_vector("features"))


class SparseAssemblerModel(FeatureAssemblerModel):
    """Assembles the same features for any number of levels, using a `column_name, level, pos` lookup table.

    Level indices are resolved with a join, and `feature_vector` stores only the non-zero indicators.
    Indicator names are available from `feature_names` but not from the vector's ML attributes.
    """

    sizes = Param(Params._dummy(), "sizes", "the number of levels of each text column")

    def __init__(self, table: DataFrame | None = None, **params):
        super().__init__(**params)
        self.table = table

    def _sizes(self) -> dict[str, int]:
        return self.getOrDefault(self.sizes)

    def _places(self) -> dict[str, DataFrame]:
        """Return a `level, pos` lookup table per string column, with `pos` indexing into the full vector."""
        offsets = accumulate(
            self._sizes().values(), initial=self.indicator_places().start
        )
        return {
            name: self.table.filter(F.col("column_name") == name).selectExpr(
                "level", f"int(pos + {offset}) AS pos"
            )
            for name, offset in zip(self._sizes(), offsets)
        }

    def feature_names(self, spark: SparkSession) -> DataFrame:
        names_df = super().feature_names(spark)
        for name, levels_df in self._places().items():
            names_df = names_df.union(
                levels_df.select("pos", concat(lit(f"{name}_"), "level"))
            )
        return names_df.orderBy("pos")

    def _with_features(
        self, df: DataFrame, numbers: Column, differences: Column
    ) -> DataFrame:
        lookups = self._places()
        indicators = self.indicator_places()
        # Nest the input row in a struct during the lookups so its columns cannot collide with temporary ones.
        nested_df = df.select(
            struct("*").alias("row"),
            numbers.alias("numbers"),
            differences.alias("differences"),
            array().cast("array<int>").alias("set"),
        )
        join_levels = DataFrame.join if df.isStreaming else lookup_join
        for name, levels_df in lookups.items():
            joined_df = join_levels(
                nested_df.withColumn("level", F.col("row")[name]),
                levels_df,
                "level",
                "left",
            )
            nested_df = joined_df.withColumn(
                "set", array_compact(array_append("set", F.col("pos")))
            ).drop("level", "pos")
        before, after = (
            lit([*span])
            for span in (range(indicators.start), range(indicators.stop, self.width()))
        )
        sparse = struct(
            lit(0).alias("type"),
            lit(self.width()).alias("size"),
            concat(before, "set", after).alias("indices"),
            concat("numbers", array_repeat(lit(1.0), size("set")), "differences").alias(
                "values"
            ),
        )
        # No SQL function builds a sparse vector, but `from_json` can deserialize one from its storage format.
        vector = from_json(
            to_json(struct(sparse.alias("it"))), StructType().add("it", VectorUDT())
        )["it"]
        original_cols = (
            F.col("row")[name].alias(name)
            for name in df.drop("features", "feature_vector").columns
        )
        return nested_df.select(
            *original_cols,
            vector_to_array(vector).alias("features"),
            vector.alias("feature_vector"),
        )

    def write(self) -> DefaultParamsWriter:
        return _WriterWithLevels(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ReaderWithLevels(cls)


class _WriterWithLevels(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.table.write.parquet(join(path, "levels"))


class _ReaderWithLevels(DefaultParamsReader):
    def load(self, path: str) -> SparseAssemblerModel:
        model = super().load(path)
        model.table = self.sparkSession.read.parquet(join(path, "levels"))
        return model
