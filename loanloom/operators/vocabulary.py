"""Label encoding for categorical columns: fit a vocabulary once, store it and apply it to new data."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from loanloom.functions.expressions import literal, literal_array, quote
from loanloom.functions.frames import create_local_df
from loanloom.operators.categories import assign_codes, value_counts
from loanloom.operators.cleaning import fill_mode
from loanloom.operators.joins import lookup_join
from loanloom.runtime import checkpoint
from loanloom.sources.files import Location
from loanloom.sources.store import StoredTable

# Columns with up to this many distinct values are encoded with an array literal; the rest use a join.
MAX_INLINE_VALUES = 256

_ENTRY_SCHEMA = (
    "column_name string, category_value string, code bigint, row_count bigint"
)


@dataclass(frozen=True)
class CodedColumn:
    size: int
    mode: str | None
    inline_values: list[str] | None


@dataclass(frozen=True)
class Vocabulary:
    """Maps each category to its sorted index within its column. ``entries`` holds the full mapping."""

    columns: dict[str, CodedColumn]
    entries: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], max_inline: int = MAX_INLINE_VALUES
    ) -> "Vocabulary":
        top_values = _collect_top_values(df, columns, max_inline + 1)
        inline_values = {
            name: sorted(counts)
            for name, counts in top_values.items()
            if len(counts) <= max_inline
        }
        sizes = {name: len(values) for name, values in inline_values.items()}
        entries_df = create_local_df(
            df.sparkSession,
            (
                (name, value, code, top_values[name][value])
                for name, values in inline_values.items()
                for code, value in enumerate(values)
            ),
            _ENTRY_SCHEMA,
        )
        if high_cardinality_cols := [
            name for name in columns if name not in inline_values
        ]:
            codes_df = checkpoint(assign_codes(value_counts(df, high_cardinality_cols)))
            sizes.update(codes_df.groupBy("column_name").count().collect())
            entries_df = entries_df.unionByName(codes_df)
        return cls(
            {
                name: CodedColumn(
                    sizes[name],
                    next(iter(top_values[name]), None),
                    inline_values.get(name),
                )
                for name in columns
            },
            entries_df,
        )

    @classmethod
    def load(cls, location: Location) -> "Vocabulary":
        stored_table = StoredTable(location)
        columns = {
            name: CodedColumn(**fields)
            for name, fields in stored_table.properties().items()
        }
        return cls(columns, stored_table.read())

    def save(self, location: Location) -> None:
        properties = {name: asdict(column) for name, column in self.columns.items()}
        StoredTable(location).replace(self.entries.hint("rebalance"), properties)

    @property
    def cardinalities(self) -> list[int]:
        """The number of possible codes per column, including the out-of-vocabulary code."""
        return [column.size + 1 for column in self.columns.values()]

    def encode(self, df: DataFrame, count_unseen_as: str | None = None) -> DataFrame:
        """Replace the categorical columns with their integer codes.

        Nulls are imputed with the mode. Values not seen during fitting get the out-of-vocabulary
        code, which equals the column's vocabulary size. If ``count_unseen_as`` is set, a column
        with that name is added with the number of unseen values in each row.
        """
        imputed_df = fill_mode(
            df, {name: column.mode for name, column in self.columns.items()}
        )
        code_exprs, unseen_exprs = {}, ["0L"]
        for index, (name, column) in enumerate(self.columns.items()):
            value_col = quote(name)
            if column.inline_values is None:
                lookup_expr = f"_code_{index}"
                lookup_df = self.entries.filter(f"column_name = {literal(name)}")
                lookup_df = lookup_df.selectExpr(
                    f"category_value AS {value_col}", f"code AS {lookup_expr}"
                )
                imputed_df = lookup_join(imputed_df, lookup_df, name)
            else:
                known_values = literal_array(column.inline_values, "string")
                lookup_expr = (
                    f"(nullif(array_position({known_values}, {value_col}), 0) - 1)"
                )
            code_exprs[name] = f"coalesce({lookup_expr}, {column.size}) AS {value_col}"
            unseen_exprs.append(
                f"int({value_col} IS NOT NULL AND {lookup_expr} IS NULL)"
            )

        select_exprs = [code_exprs.get(name, quote(name)) for name in df.columns]
        if count_unseen_as:
            select_exprs.append(
                f"{' + '.join(unseen_exprs)} AS {quote(count_unseen_as)}"
            )
        return imputed_df.selectExpr(*select_exprs)


def _collect_top_values(
    df: DataFrame, columns: Sequence[str], limit: int
) -> dict[str, dict[str, int]]:
    """Collect up to ``limit`` non-null values per column with their row counts, most frequent first."""
    rank_expr = "row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, category_value)"
    rows = (
        value_counts(df, columns)
        .filter("category_value IS NOT NULL")
        .selectExpr(
            f"{rank_expr} AS place", "column_name", "category_value", "row_count"
        )
        .filter(f"place <= {limit}")
        .collect()
    )
    top_values: dict[str, dict[str, int]] = {name: {} for name in columns}
    for _, name, value, row_count in sorted(rows):
        top_values[name][value] = row_count
    return top_values
