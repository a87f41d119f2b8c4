"""Parse archived listing pages into daily CSV batches."""

from datetime import date
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerflow.operators.crawls import fresh_offers
from offerflow.sources.batches import BatchStore


def write_batches(
    offers: DataFrame,
    responses: DataFrame,
    boards: DataFrame,
    batch_store: BatchStore,
    day: date | None = None,
) -> None:
    """Overwrite the batches for ``boards`` with ``offers``, for ``day`` or for every crawl date in ``responses``."""
    # The collects below are small: one row per board and one per day.
    stored_days = [
        stored_day for stored_day in batch_store.days() if day in (None, stored_day)
    ]
    if stored_days and day is None:
        crawl_dates = (
            responses.filter(F.col("crawl_date").isin(stored_days))
            .select("crawl_date")
            .distinct()
        )
        stored_days = [row["crawl_date"] for row in crawl_dates.collect()]
    board_names = (
        [row["plataforma"] for row in boards.select("plataforma").collect()]
        if stored_days
        else []
    )
    # For fresh offers, fecha equals the crawl date.
    batch_store.write(
        offers, day_column="fecha", also_replacing=product(stored_days, board_names)
    )


def scrape(
    responses: DataFrame,
    boards: DataFrame,
    batch_store: BatchStore,
    *,
    layout: str | None = None,
    board: str | None = None,
    day: date | None = None,
) -> None:
    """Write one batch per board and crawl date that has fresh offers.

    The ``layout``, ``board`` and ``day`` filters are applied before any page is parsed. Existing batches for the
    selected boards and days are overwritten, even if this run finds no offers for them. Other batches are unchanged.
    """
    if layout is not None:
        boards = boards.filter(F.col("layout") == layout)
    if board is not None:
        boards = boards.filter(F.col("plataforma") == board)
    if day is not None:
        responses = responses.filter(F.col("crawl_date") == day)
    write_batches(fresh_offers(responses, boards), responses, boards, batch_store, day)
