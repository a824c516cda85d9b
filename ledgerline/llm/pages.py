"""Main text of web pages, by a wrapper inferred for each host.

Each task aligns the pages it reads into one wrapper for a host; only the wrappers are shuffled and
aligned further, in two steps, so a host with most of the pages is as quick as any other. Every
page is then read with its host's wrapper, where it lies as long as the wrappers are few enough to
be broadcast.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import written
from ledgerline.llm.wrappers import Part, Wrapper, align, article_of, extract, page_parts

STEPS = 32


def _packed(wrapper: Wrapper) -> str:
    return json.dumps(wrapper)


def _unpacked(text: str) -> Wrapper:
    parts, optional, pages = json.loads(text)
    return Wrapper([Part(*part) for part in parts], optional, pages)


def _infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper for each host of a task. Pages with the same parts only add to the sizes."""
    found: dict[str, Wrapper] = {}
    for batch in batches:
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html"), strict=True):
            parts = page_parts(html.as_py())
            page = Wrapper(parts, [False] * len(parts), 1)
            found[host] = align(found[host], page) if host in found else page
    yield pa.RecordBatch.from_pydict({"host": pa.array(list(found), pa.string()), "wrapper": pa.array(list(map(_packed, found.values())), pa.string())})


def _merge(group: pd.DataFrame) -> pd.DataFrame:
    first, *rest = map(_unpacked, sorted(group["wrapper"]))
    for wrapper in rest:
        first = align(first, wrapper)
    return group.iloc[:1].assign(wrapper=_packed(first))


def _conclude(group: pd.DataFrame) -> pd.DataFrame:
    article, around, template = article_of(_unpacked(_merge(group)["wrapper"].iloc[0]))
    return pd.DataFrame({"host": group["host"].iloc[:1], "article": article, "around": around, "template": [template]})


def extract_pages(pages: DataFrame) -> DataFrame:
    """The main text of pages (page_id, url, html).

    One row per page: page_id, url, text and n_chars. The text is the page's article without menus,
    headers, footers, sidebars, notices, adverts, forms, comments and markup, with character
    references decoded and white space inside a block as one blank. Blocks are joined by an empty
    line.

    A null or empty html has an empty text. Pages without a url form one host, so do those of a host
    in any letter case. Repeated rows are read one by one, other columns ignored.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[^:/?#]*://([^/?#]*)", 1), F.lit("")))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    found = pages.where("html <> ''").select("host", "html").mapInArrow(_infer, "host string, wrapper string")
    found = found.withColumn("step", F.pmod(F.xxhash64("wrapper"), F.lit(STEPS)))
    found = found.groupBy("host", "step").applyInPandas(_merge, "host string, wrapper string, step long")
    sites = written(found.groupBy("host").applyInPandas(_conclude, "host string, article string, around string, template array<long>"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(name) for name in ("html", "article", "around", "template")), strict=True)
            texts = [extract(*(x.as_py() or "" for x in page), frozenset(template.as_py() or ())) for *page, template in rows]
            arrays = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, ["page_id", "url", "text", "n_chars"])

    id_type = pages.schema["page_id"].dataType.simpleString()
    return pages.join(sites, "host", "left").mapInArrow(read, f"page_id {id_type}, url string, text string, n_chars long")
