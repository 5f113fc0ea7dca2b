"""Categorical encoding and feature vector assembly.

Categories are always ordered by descending frequency, then ascending UTF-8 bytes, so encodings are
independent of row order and partitioning. Vocabularies stay in DataFrames and are applied by joins,
and vectors are sparse, so neither query plans nor rows grow with cardinality.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from itertools import accumulate

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from purser.operators.joins import choose_join_strategy, lookup
from purser.operators.ordering import with_row_index
from purser.operators.partitions import get_shuffle_partitions
from purser.sources.files import read_json, write_json
from purser.sources.scratch import outside_scopes


def index_column_name(name: str) -> str:
    return f"{name}_index"


@dataclass(frozen=True, eq=False)
class CategoryIndex:
    """A mapping from a column's non-null values, cast to string, to zero-based indexes.

    It replaces MLlib's ``StringIndexer`` and ``IndexToString`` with a DataFrame of
    ``category, n_rows, category_index``, so it scales to billions of distinct values.
    """

    column: str
    table: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, column: str) -> CategoryIndex:
        values_df = df.select(F.col(column).cast("string").alias("category")).dropna()
        counts_df = values_df.groupBy("category").agg(F.count("*").alias("n_rows"))
        return cls(
            column,
            with_row_index(counts_df, [F.desc("n_rows"), "category"], "category_index"),
        )

    @cached_property
    def _summary(self) -> Row:
        return self.table.agg(
            F.count("*").alias("size"),
            F.min_by("category", "category_index").alias("commonest"),
            F.zeroifnull(F.sum("n_rows")).alias("n_rows"),
        ).first()

    @property
    def size(self) -> int:
        return self._summary.size

    @property
    def commonest(self) -> str | None:
        return self._summary.commonest

    @cached_property
    def _strategy(self) -> str:
        return choose_join_strategy(self.table.drop("n_rows"))

    def _hot_categories(self) -> list[str]:
        """Return the categories with enough rows at fit time to fill half a shuffle partition."""
        threshold = self._summary.n_rows / (
            2 * get_shuffle_partitions(self.table.sparkSession)
        )
        return [
            row.category
            for row in self.table.where(F.col("n_rows") >= threshold).collect()
        ]

    def encode(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each value's index; null and unseen values map to null. ``df`` may be streaming.

        A DataFrame without the column is returned unchanged, so labelled and unlabelled data
        can share one pipeline.
        """
        if self.column not in df.columns:
            return df
        lookup_df = self.table.select(
            F.col("category").alias("_category"),
            F.col("category_index").alias(output_col),
        )
        keyed_df = df.withColumn("_category", F.col(self.column).cast("string")).drop(
            output_col
        )
        hot_keys = self._hot_categories() if df.isStreaming else None
        joined_df = lookup(
            keyed_df, lookup_df, "_category", strategy=self._strategy, hot_keys=hot_keys
        )
        return joined_df.drop("_category")

    def decode(self, df: DataFrame, index_col: str, output_col: str) -> DataFrame:
        """Add the category string for each index in ``index_col``."""
        lookup_df = self.table.select(
            F.col("category_index").alias(index_col),
            F.col("category").alias(output_col),
        )
        return lookup(df, lookup_df, index_col, strategy=self._strategy)

    def save(self, path: str) -> None:
        """Write the index table to a subdirectory named after the column."""
        self.table.write.parquet(f"{path}/{self.column}")

    @classmethod
    def load(cls, spark: SparkSession, path: str, column: str) -> CategoryIndex:
        reader = spark.read.schema(
            "category string, n_rows bigint, category_index bigint"
        )
        return cls(column, reader.parquet(f"{path}/{column}"))


Vocabularies = Mapping[str, CategoryIndex]


def vocabularies_from_counts(
    counts_df: DataFrame, columns: Sequence[str]
) -> Vocabularies:
    """Build a vocabulary per column from ``column_name, category, n`` rows, using a single sort.

    Models keep references to the vocabularies, so they are staged outside any scratch scope.
    """
    grouped = counts_df.dropna(subset="category").groupBy("column_name", "category")
    sort_keys = ["column_name", F.desc("n_rows"), "category"]
    with outside_scopes():
        indexed_df = with_row_index(
            grouped.agg(F.sum("n").alias("n_rows")), sort_keys, "place"
        )
    offsets = dict(indexed_df.groupBy("column_name").agg(F.min("place")).collect())

    def build_index_table(name: str) -> DataFrame:
        index = (F.col("place") - offsets.get(name, 0)).alias("category_index")
        return indexed_df.where(F.col("column_name") == name).select(
            "category", "n_rows", index
        )

    return {name: CategoryIndex(name, build_index_table(name)) for name in columns}


def fit_vocabularies(df: DataFrame, columns: Sequence[str]) -> Vocabularies:
    """Fit a vocabulary for each of the given string columns in a single scan."""
    unpivoted_df = df.unpivot([], list(columns), "column_name", "category")
    return vocabularies_from_counts(unpivoted_df.withColumn("n", F.lit(1)), columns)


def add_category_indexes(df: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """Add ``<column>_index`` for each vocabulary; null and unseen values map to null."""
    for name, vocabulary in vocabularies.items():
        df = vocabulary.encode(df, index_column_name(name))
    return df


def is_unseen(name: str) -> Column:
    """Flag non-null, out-of-vocabulary values. Use after ``add_category_indexes``."""
    return F.col(name).isNotNull() & F.col(index_column_name(name)).isNull()


def with_nominal_metadata(code: Column, name: str, n_categories: int) -> Column:
    """Attach metadata to zero-based codes so MLlib treats them as categorical without a scan."""
    metadata = {"ml_attr": {"type": "nominal", "num_vals": n_categories}}
    return code.cast("double").alias(name, metadata=metadata)


def one_hot_encode(
    df: DataFrame, code_col: str, n_slots: int, output_col: str
) -> DataFrame:
    """Add a sparse one-hot vector, which is all zeros if the code is null or equals ``n_slots``."""
    if not n_slots:
        return df.withColumn(
            output_col, array_to_vector(F.array().cast("array<double>"))
        )
    coded_df = df.select(
        "*",
        with_nominal_metadata(
            F.coalesce(code_col, F.lit(n_slots)), "_code", n_slots + 1
        ),
    )
    encoder = OneHotEncoder(inputCol="_code", outputCol=output_col, dropLast=True)
    return encoder.fit(coded_df).transform(coded_df).drop("_code")


@dataclass(frozen=True)
class VectorLayout:
    """The layout of a feature vector assembled from input columns with no missing values.

    Attributes:
        inputs: The input columns, in vector order.
        one_hot: The vocabulary of each string column. k categories take k - 1 slots, and the last
            category is encoded as all zeros.
        nominal: The cardinality of each column that holds zero-based category codes.
        continuous: The columns that hold measurements rather than counts or flags.
    """

    inputs: Sequence[str]
    one_hot: Vocabularies = field(default_factory=dict)
    nominal: Mapping[str, int] = field(default_factory=dict)
    continuous: Sequence[str] = ()

    @property
    def slots(self) -> dict[str, range]:
        """The range of vector positions occupied by each input."""
        widths = [
            max(self.one_hot[name].size - 1, 0) if name in self.one_hot else 1
            for name in self.inputs
        ]
        ends = accumulate(widths)
        return {
            name: range(end - width, end)
            for name, width, end in zip(self.inputs, widths, ends)
        }

    @property
    def columns(self) -> list[str]:
        """The name of each input's numeric column in the output of ``indexed``."""
        return [
            index_column_name(name) if name in self.one_hot else name
            for name in self.inputs
        ]

    def without(self, name: str) -> VectorLayout:
        """Return a copy of this layout with one input removed."""
        return replace(
            self,
            inputs=[column for column in self.inputs if column != name],
            one_hot={
                column: index
                for column, index in self.one_hot.items()
                if column != name
            },
            continuous=[column for column in self.continuous if column != name],
        )

    def indexed(self, df: DataFrame) -> DataFrame:
        """Add an index column for each string input that does not already have one."""
        unindexed_cols = (
            name for name in self.one_hot if index_column_name(name) not in df.columns
        )
        return add_category_indexes(
            df, {name: self.one_hot[name] for name in unindexed_cols}
        )

    def assemble(self, df: DataFrame) -> DataFrame:
        """Add ``features``, a vector whose metadata names the slots and marks categorical ones."""
        encoded_df, input_cols = self.indexed(df), []
        for name, slots in self.slots.items():
            if name in self.nominal:
                input_cols.append(f"{name}_code")
                encoded_df = encoded_df.select(
                    "*",
                    with_nominal_metadata(
                        F.col(name), input_cols[-1], self.nominal[name]
                    ),
                )
            elif name not in self.one_hot:
                input_cols.append(name)
            elif slots:
                input_cols.append(f"{name}_slot")
                encoded_df = one_hot_encode(
                    encoded_df, index_column_name(name), len(slots), input_cols[-1]
                )
        assembled_df = VectorAssembler(
            inputCols=input_cols, outputCol="features"
        ).transform(encoded_df)
        return assembled_df.drop(*set(encoded_df.columns) - set(df.columns))

    def save(self, spark: SparkSession, path: str) -> None:
        for vocabulary in self.one_hot.values():
            vocabulary.save(f"{path}/categories")
        write_json(
            spark, f"{path}/layout.json", vars(self) | {"one_hot": list(self.one_hot)}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> VectorLayout:
        settings = read_json(spark, f"{path}/layout.json")
        indexes = [
            CategoryIndex.load(spark, f"{path}/categories", name)
            for name in settings["one_hot"]
        ]
        return cls(**settings | {"one_hot": {index.column: index for index in indexes}})
