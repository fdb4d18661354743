"""Main text of web pages, by a recurrent labeller of their blocks.

The labeller reads a page's blocks in both directions and decides for each, in view of
the whole page, whether it belongs to the article. It learns from a bounded sample of
the pages themselves. There, tags that tell what they hold (``article``, ``nav``, ...)
give the labels. Copies of these pages get other layouts, so that it also knows menus,
notices or comments that the sample happens to lack or that go by other names.
"""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlark.llm.block_labeller import BlockLabeller
from ledgerlark.llm.page_blocks import FEATURES, Block, features, read_blocks
from ledgerlark.llm.tables import over_batches

MAIN = [("article",), ("main",), ("main", "article"), ("div", "content"), ("div", "post", "body"), ("div", "article", "body"), ("div", "entry", "content"), ("section", "article"), ("div", "story")]
# what stands around articles
OTHER = [
    ("nav",), ("nav", "menu"), ("div", "menu"), ("ul", "nav"), ("header",), ("div", "header"), ("div", "breadcrumb"), ("footer",), ("div", "footer"),
    ("aside",), ("aside", "sidebar"), ("div", "sidebar"), ("div", "widget"), ("div", "related"), ("div", "ad"), ("div", "ads"), ("div", "advert"), ("div", "banner"), ("div", "sponsored"), ("div", "promo"),
    ("div", "notice"), ("div", "cookie", "notice"), ("div", "cookie"), ("div", "popup"), ("div", "modal"), ("form",), ("form", "search"), ("div", "newsletter"), ("div", "share"), ("div", "social"),
    ("div", "comments"), ("section", "comments"), ("div", "comment"), ("ol", "comment", "list"), ("ul", "comments"), ("div", "pagination"), ("div", "copyright"),
]
_MAIN_WORDS = {"article", "main"}
_OTHER_WORDS = {w for path in OTHER for w in path} - {"div", "section", "ul", "ol", "list"}


def told_by_tags(blocks: list[Block]) -> np.ndarray:
    """Whether each block is in an article, by the meaning of its tags. On a page
    without such tags, everything outside menus, footers and the like is."""
    other = np.array([bool(_OTHER_WORDS & set(b.path)) for b in blocks], bool)
    main = np.array([bool(_MAIN_WORDS & set(b.path)) for b in blocks], bool)
    return (main if main.any() else np.ones(len(blocks), bool)) & ~other


def other_layout(blocks: list[Block], labels: np.ndarray, rnd: random.Random) -> tuple[list[Block], np.ndarray]:
    """The page with its parts in other containers and with more blocks around and inside the article."""
    frame, main = rnd.choice([("html", "body"), ("html", "body", "div", "page"), ("html", "body", "div", "wrapper", "div")]), rnd.choice(MAIN)
    out: list[tuple[Block, bool]] = []

    def extra(around: tuple[str, ...]) -> None:
        path = (*around, *rnd.choice(OTHER))
        for _ in range(rnd.choice([1, 1, 2, 5])):
            words = rnd.choice(blocks).text.split()
            a = rnd.randrange(len(words))
            text = " ".join(words[a:a + rnd.choice([1, 2, 6, 20, 60])])
            out.append((Block(path + rnd.choice([(), ("p",), ("ul", "li"), ("div",)]), text, rnd.choice([0.0, 0.0, 1.0])), False))

    for b, is_main in zip(blocks, labels.tolist(), strict=True):
        if rnd.random() < 0.15:
            extra((*frame, *main) if is_main and rnd.random() < 0.5 else frame)
        tail = b.path[-1:] if b.path and b.path[-1] in ("p", "h1", "h2", "li", "td", "blockquote") else ()
        out.append((Block((*frame, *(main if is_main else rnd.choice(OTHER)), *tail), b.text, b.linked), is_main))
    for _ in range(rnd.choice([0, 1, 3])):
        extra(frame)
    return [b for b, _ in out], np.array([m for _, m in out], bool)


def train_labeller(pages: list[str], most_blocks: int, seed: int = 3) -> BlockLabeller:
    rnd, examples = random.Random(seed), []
    for page in pages:
        if blocks := read_blocks(page)[:most_blocks]:
            labels = told_by_tags(blocks)
            examples += [(blocks, labels), *(other_layout(blocks, labels, rnd) for _ in range(3))]
    model = BlockLabeller(FEATURES)
    if examples:
        model.fit([features(b) for b, _ in examples], [m for _, m in examples])
    return model


def main_texts(pages: DataFrame, page_id: str = "page_id", html: str = "html", keep: tuple[str, ...] = (), sample: int = 200, sample_blocks: int = 400, sample_chars: int = 1_000_000) -> DataFrame:
    """The main text of every row of ``pages``: ``page_id``, ``text``
    and the columns named in ``keep``.

    The blocks of the article, in page order, joined by one space; white space inside
    them is one space. Null and empty pages, and those without an article, give "".
    ``sample`` pages, those of the lowest hash among those of at most ``sample_chars``
    characters, train the labeller, whatever the table's size; it learns from the first
    ``sample_blocks`` blocks of each. Of all pages, it labels every block by all of its
    words. Repeated rows give equal results.
    """
    chosen = pages.where(F.length(html).between(1, sample_chars)).select(F.xxhash64(html).alias("h"), html).orderBy("h", html).limit(sample).collect()
    model = pages.sparkSession.sparkContext.broadcast(train_labeller([r[1] for r in chosen], sample_blocks))

    def step(batches):
        for batch in batches:
            for a in range(0, batch.num_rows, 500):
                part = batch.slice(a, 500)
                blocks = [read_blocks(p.as_py()) for p in part.column(1)]
                labels = model.value.label([features(b) for b in blocks])
                texts = [" ".join(b.text for b, m in zip(bs, ms.tolist(), strict=True) if m) for bs, ms in zip(blocks, labels, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string()), *part.columns[2:]], names=["page_id", "text", *keep])

    picked = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(html).alias("text"), *keep)
    return over_batches(picked, step, picked.schema)
