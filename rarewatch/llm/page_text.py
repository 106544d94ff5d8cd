"""Main text of web pages, from the container that the pages of a host agree on.

Every page scores its containers by the text they hold and votes for one, by a path of elements and
class names without numbers. Spark counts the votes per host. Each page is then read again, and the
text of its host's winning container returned; a page without such a container keeps its own choice.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarewatch.llm.common import arrow_rows, stored
from rarewatch.llm.markup import Block, Page
from rarewatch.session import ship_package
from rarewatch.sources.tables import load

#: A container must hold this share of a page's text to stand for the page.
SHARE = 0.8
#: How much more a character counts in an article or main element.
LANDMARK_WEIGHT = 4
#: Parts that the pages of one host are dealt into when they meet its winning path.
SALTS = 32
HOST = r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"


def _containers(path: str) -> list[str]:
    """The path itself and all around it, innermost first; the page as a whole is ``""``."""
    out = [path]
    while path:
        path = path.rpartition("/")[0]
        out.append(path)
    return out


def _inside(path: str, container: str) -> bool:
    return path == container or path.startswith(f"{container}/")


def best_container(blocks: list[Block]) -> str | None:
    """The innermost container with most of the page's text; widened to its article or its main headline."""
    held: dict[str, int] = defaultdict(int)
    for block in blocks:
        weight = max(0, len(block.text) - block.linked)
        if "/article" in block.path or "/main" in block.path:
            weight *= LANDMARK_WEIGHT
        for container in _containers(block.path):
            held[container] += weight
    if not held.get(""):
        return None
    best = max((c for c, n in held.items() if n >= SHARE * held[""]), key=lambda c: (c.count("/"), held[c], c))
    around = _containers(best)
    for container in around:
        if container.rpartition("/")[2].split(".")[0] in ("article", "main"):
            return container
    headline = next((b.path for b in blocks if b.tag == "h1"), best)
    for container in around:
        if container.rpartition("/")[2].split(".")[0] in ("body", "html", ""):
            break
        if _inside(headline, container):
            return container
    return best


def main_text(blocks: list[Block], container: str | None) -> str:
    """The blocks in ``container``, one a line; in the page's own best one if it has no text there."""
    found = [b.text for b in blocks if container is not None and _inside(b.path, container)]
    if not found:
        own = best_container(blocks)
        found = [b.text for b in blocks if own is None or _inside(b.path, own)]
    return "\n".join(found)


def extract_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages`` (``page_id``, ``url``, ``html``).

    Null and empty pages, and pages without an article, have an empty text. Pages without a host in
    their ``url`` choose for themselves. Repeated rows all come back, and all vote.
    """
    ship_package(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.col("url").cast("string"), HOST, 1))
    pages = pages.select("page_id", "url", F.nullif(host, F.lit("")).alias("host"), F.col("html").cast("string").alias("html"))

    def vote(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = [best_container(Page(page.as_py()).blocks) for page in batch.column(1)]
            yield arrow_rows(["host", "path"], [pa.string()] * 2, [batch.column(0), best])

    votes = (pages.where("host is not null and html <> ''").select("host", "html").mapInArrow(vote, "host string, path string")
             .where("path is not null").groupBy("host", "path").count())
    winners = stored(votes.groupBy("host").agg(F.max_by("path", F.struct("count", "path")).alias("path")), "page-containers")
    # A host may have a large part of all pages, so its pages are spread over many tasks if Spark has to shuffle them.
    spread = winners.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = pages.withColumn("salt", (F.monotonically_increasing_id() % SALTS).cast("int"))

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(Page(page.as_py() or "").blocks, path.as_py())
                     for page, path in zip(batch.column(2), batch.column(3), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                              pa.array([len(t) for t in texts], pa.int64())],
                                             ["page_id", "url", "text", "n_chars"])

    page_type, url_type = (pages.schema[c].dataType.simpleString() for c in ("page_id", "url"))
    return salted.join(spread, ["host", "salt"], "left").select("page_id", "url", "html", "path").mapInArrow(
        extract, f"page_id {page_type}, url {url_type}, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(load(spark, tables_dir, "pages"))
