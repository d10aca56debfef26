"""Main text of web pages."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.labelled_pages import NAMES, labelled_pages
from shelfspark.llm.page_tree import TreeModel, learn
from shelfspark.llm.tables import by_size


@cache
def page_model() -> TreeModel:
    """The model learned from the library's labelled pages, once per process."""
    return learn(labelled_pages(), NAMES)


def extract_main_text(pages: DataFrame, model: TreeModel | None = None, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """One row per input row: id, url, ``text`` and ``n_chars`` (its code points).

    The text is that of the elements which ``model`` takes for the article, by
    default one learned from the library's labelled pages. Character references
    are decoded, white space within a block is one space, and blocks are joined
    by a line feed. Null or empty pages and pages without an article give empty
    text. Repeated rows come back repeated; other columns are ignored.
    """
    model = model or page_model()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 2):
            texts = [model.main_text(html.as_py()) for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                names=["id", "url", "text", "n_chars"])

    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).alias("html"))
    return (rows.mapInArrow(extract, "id long, url string, text string, n_chars long")
            .withColumnsRenamed({"id": id_col, "url": url_col}))
