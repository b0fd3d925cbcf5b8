"""Publish stored result tables to an external database or a wide-column store."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from reelmill import batch
from reelmill.functions.text import row_key
from reelmill.operators.cells import to_cells
from reelmill.session import run_concurrently
from reelmill.sinks import results
from reelmill.sinks.connector import Connector
from reelmill.sinks.spec import TableSpec
from reelmill.sinks.store import Store, verify_unique_keys


@dataclass(frozen=True)
class CellLayout:
    """Wide-column layout of a query result: row key `<prefix>_<key>`, one cell per qualifier."""

    question: batch.QuerySpec
    table: TableSpec
    prefix: str
    qualifiers: tuple[str, ...]

    def cells(self, df: DataFrame) -> DataFrame:
        """Convert result rows to wide-column cells."""
        return to_cells(
            df, row_key(self.prefix, *self.question.table.key), self.qualifiers
        )


TOP_MOVIE_CELLS = CellLayout(
    batch.TOP_TEN,
    results.TOP_MOVIE_CELLS,
    "rank",
    ("movie_id", "title", "avg_rating", "rating_count"),
)
FAVOURITE_GENRE_CELLS = CellLayout(
    batch.FAVOURITES,
    results.FAVOURITE_GENRE_CELLS,
    "user",
    ("age", "occupation", "total_ratings", "favourite_genre", "genre_count"),
)
CELL_LAYOUTS = (TOP_MOVIE_CELLS, FAVOURITE_GENRE_CELLS)


def publish(store: Store, connector: Connector, *, as_cells: bool = False) -> None:
    """Write the five result tables, or the two cell tables, to `connector` and verify them."""
    result_tables = batch.set_up_result_tables(store)
    if as_cells:
        outputs = [
            (c.table, c.cells(result_tables[c.question.table.name].read()))
            for c in CELL_LAYOUTS
        ]
    else:
        outputs = [(table.spec, table.read()) for table in result_tables.values()]

    def write_and_verify(output: tuple[TableSpec, DataFrame]) -> None:
        connector.write(*output)
        connector.confirm(*output)

    run_concurrently(store.spark, write_and_verify, outputs)


def publish_cells(store: Store, cell_store: Store) -> dict[str, DataFrame]:
    """Upsert the stored top movies and favourite genres into cell tables of the same names.

    Returns all cells read back from each table, after verifying values and key uniqueness.
    """
    result_tables = batch.set_up_result_tables(store)

    def upsert_and_verify(layout: CellLayout) -> tuple[str, DataFrame]:
        name = layout.question.table.name
        cells = layout.cells(result_tables[name].read())
        table = cell_store.table(replace(layout.table, name=name))
        table.upsert(cells)
        table.confirm(cells)
        verify_unique_keys(table.spec, table.read())
        return name, table.read()

    return dict(run_concurrently(store.spark, upsert_and_verify, CELL_LAYOUTS))
