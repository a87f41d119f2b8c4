"""Test that Python worker memory stays bounded however many pages or files a task processes. All data is synthetic."""

import tracemalloc
from weakref import WeakValueDictionary

import pyarrow as pa
import pytest
from pyarrow import fs

from offerflow.operators import pages
from offerflow.operators.long_texts import map_texts
from offerflow.plans import snapshot, streams
from offerflow.schema import BATCH_FILES, LONG, STRING, struct_of
from offerflow.sources import folders
from tests.support import (
    assert_same_rows,
    day,
    timestamp_at,
    table,
    write_files,
    write_tables,
)

_ONE_CARD_OF_EACH_LAYOUT = (
    '<div class="rand-job-search-results"><ul><li>a</li></ul></div>'
    '<div class="col-12 col-sm-12 col-md-12 col-lg-9"><div>b</div></div>'
    '<div class="listado2014 card oferta">c</div>'
)


def test_map_texts_preserves_content_and_row_alignment(spark):
    def append_text_column(batches):
        return (
            batch.append_column("text", pa.array(texts)) for batch, texts in batches
        )

    texts = [None, "", "a" * 256, "\r\n\0\x85" * 200, "x" + "😀é" * 1_400_000, "last"]
    schema = struct_of(number=LONG, text=STRING)
    df = table(
        spark,
        schema,
        [{"number": number, "text": text} for number, text in enumerate(texts)],
    ).coalesce(1)
    assert_same_rows(
        map_texts(df, "text", append_text_column, schema),
        enumerate(text or "" for text in texts),
    )


@pytest.mark.parametrize(
    ("query", "layout"),
    [
        (streams.stream_page_offers, "grid"),
        (snapshot.daily_run, "list"),
    ],
)
def test_number_of_parsed_cards_in_memory_is_bounded(
    spark, tmp_path, monkeypatch, query, layout
):
    original_parse = pages._parse
    cards_read = spark.sparkContext.accumulator(0)

    class Card(dict):
        alive = None

    def tracking_parse(rows, card_type, read_card):
        def tracking_read_card(*args):
            if Card.alive is None:
                Card.alive = WeakValueDictionary()
            card = Card(read_card(*args))
            Card.alive[id(card)] = card
            cards_read.add(1)
            if len(Card.alive) > 12:
                raise MemoryError("the cards of more than 1.2 MB of pages are held")
            return card

        return original_parse(rows, card_type, tracking_read_card)

    monkeypatch.setattr(pages, "_parse", tracking_parse)
    page_count = 25 * spark.sparkContext.defaultParallelism
    html = " " * 100_000 + _ONE_CARD_OF_EACH_LAYOUT
    page = {
        "plataforma": "Uno",
        "crawl_date": day(0),
        "fetched_at": timestamp_at(0),
        "url": "/",
        "http_status": 200,
    }
    responses = [
        {**page, "response_id": i, "crawl_id": i, "html": html}
        for i in range(page_count)
    ]
    boards = [{"plataforma": "Uno", "layout": layout, "base_url": "/"}]
    query(
        spark, write_tables(tmp_path, listing_pages=responses, boards=boards)
    ).collect()
    assert cards_read.value >= page_count


def test_archived_files_are_unpacked_in_small_batches(spark, tmp_path, monkeypatch):
    original_unpack = folders._unpack
    batch_count = spark.sparkContext.accumulator(0)

    def counting_unpack(files, uri):
        for batch in original_unpack(files, uri):
            batch_count.add(1)
            yield batch

    monkeypatch.setattr(folders, "_unpack", counting_unpack)
    files = [
        {
            "file_path": f"a/{n}",
            "landed_at": timestamp_at(n),
            "csv_text": f"{n:07},é\n" * 10_000,
        }
        for n in range(60)
    ]
    restored = folders.CollectorFolders.restore(
        table(spark, BATCH_FILES, files).coalesce(1), str(tmp_path / "tree")
    )
    assert batch_count.value >= 6
    assert_same_rows(restored.files(), files)


def test_listed_files_are_opened_in_small_batches(tmp_path):
    names = [f"a/{i}.csv" for i in range(60)]
    write_files(tmp_path, dict.fromkeys(names, "x" * 100_000))
    listing = pa.record_batch({"stored_path": names, "size": [100_000] * len(names)})
    batch_sizes = [
        len(batch) for batch in folders._open_files(iter([listing]), tmp_path.as_uri())
    ]
    assert sum(batch_sizes) == len(names) and max(batch_sizes) <= 12


@pytest.mark.parametrize("name", ["{}.csv", "a/{}.csv", "{}/a.csv"])
def test_listing_memory_does_not_grow_with_file_count(tmp_path, name):
    def measure_peak_bytes(file_count):
        root = tmp_path / str(file_count)
        write_files(root, dict.fromkeys(map(name.format, range(file_count)), ""))
        listing = folders._list_partition_files(
            iter([pa.record_batch({"id": [0]})]), root.as_uri(), tasks=1
        )
        tracemalloc.start()
        try:
            assert sum(map(len, listing)) == file_count
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    small_peak = measure_peak_bytes(3_000)
    large_peak = measure_peak_bytes(12_000)
    assert large_peak < 1.25 * small_peak


def test_non_local_filesystem_listing_matches_local_listing(tmp_path, monkeypatch):
    def list_files():
        partitions = (
            iter([pa.record_batch({"id": [partition_id]})]) for partition_id in range(3)
        )
        batches = [
            batch
            for partition in partitions
            for batch in folders._list_partition_files(
                partition, tmp_path.as_uri(), tasks=3
            )
        ]
        return sorted(
            (row["file_path"], row["size"])
            for batch in batches
            for row in batch.to_pylist()
        )

    files = {
        "top.csv": "a",
        "a/empty.csv": "",
        "a/b/c/.deep": "abc",
        "_b/ñ 1.csv": "ab",
    }
    write_files(tmp_path, files)
    expected = sorted((name, len(text)) for name, text in files.items())
    assert list_files() == expected
    filesystem = fs.SubTreeFileSystem(str(tmp_path.parent), fs.LocalFileSystem())
    monkeypatch.setattr(
        folders, "_open_in_task", lambda uri: (filesystem, tmp_path.name)
    )
    assert list_files() == expected
