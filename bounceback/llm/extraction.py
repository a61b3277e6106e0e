"""Extract the main text of web pages with a recurrent sequence labeller.

A bidirectional LSTM runs over all leaf blocks of a page, so each block is classified with full-page
context (Leonhardt et al., 2020). Pages are labelled within their input partitions, with no shuffle.
"""

from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.functions.columns import ColumnOrName
from bounceback.llm.arrays import bounded_slices, counts_to_offsets
from bounceback.llm.html_blocks import (
    Block,
    featurize_blocks,
    infer_content_labels,
    read_blocks,
)
from bounceback.llm.layouts import LayoutGenerator
from bounceback.llm.learning import draw, join_sampled_rows
from bounceback.llm.recurrent import BiLstm, train
from bounceback.llm.texts import map_texts, sanitize_text

_BLOCKS_PER_BATCH = 8192
_MAX_TRAINING_PAGE_BLOCKS = 512
_MIN_PROSE_LENGTH = 40


@dataclass(frozen=True)
class BlockLabeller:
    """A trained network that classifies page blocks as article content or boilerplate."""

    network: BiLstm

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        sample_pages: int = 300,
        max_page_bytes: int = 256 << 10,
        layouts: int = 1500,
        width: int = 32,
        steps: int = 250,
        seed: int = 0,
    ) -> "BlockLabeller":
        """Train on at most ``sample_pages`` pages of up to ``max_page_bytes`` each.

        ``pages`` must have ``page_id`` and ``html`` columns; no labels are required. Weak labels are
        inferred for pages whose markup identifies the article. Prose from all sampled pages is also
        used to generate ``layouts`` synthetic pages with random layouts.
        """
        sampled_ids = draw(pages.select("page_id"), sample_pages)
        sampled_df = join_sampled_rows(
            pages.select("page_id", sanitize_text("html").alias("html")),
            sampled_ids,
            "page_id",
        )
        within_limit_df = sampled_df.where(F.octet_length("html") <= max_page_bytes)
        parsed_pages = [
            read_blocks(html) for (html,) in sorted(set(within_limit_df.collect()))
        ]
        parsed_pages = [
            page for page in parsed_pages if 0 < len(page) <= _MAX_TRAINING_PAGE_BLOCKS
        ]
        texts = (block.text for page in parsed_pages for block in page)
        generator = LayoutGenerator(
            [text for text in texts if len(text) >= _MIN_PROSE_LENGTH], seed
        )
        labelled_pages = [(page, infer_content_labels(page)) for page in parsed_pages]
        labelled_pages += [generator.page() for _ in range(layouts)]
        examples = [
            (featurize_blocks([page]), labels) for page, labels in labelled_pages
        ]
        return cls(train(examples, width, steps, seed))

    def main_text(self, html: ColumnOrName = "html") -> Column:
        """Return the article's text blocks in page order, one per line.

        Character references are decoded and whitespace within a block is collapsed. Malformed HTML
        is parsed as a browser would parse it. Returns "" for null pages and pages with no article.
        """
        return map_texts(partial(_extract_main_texts, self.network), html, "string")


def _extract_main_texts(network: BiLstm, pages: pa.Array) -> pa.Array:
    parsed_pages = list(map(read_blocks, pages.tolist()))
    batches = bounded_slices(np.array(list(map(len, parsed_pages))), _BLOCKS_PER_BATCH)
    return pa.array(
        [
            text
            for batch in batches
            for text in _extract_articles(network, parsed_pages[batch])
        ]
    )


def _extract_articles(network: BiLstm, pages: list[list[Block]]) -> list[str]:
    lengths = np.array(list(map(len, pages)))
    is_content = network.predict(featurize_blocks(pages), lengths) >= 0.5
    return [
        "\n".join(block.text for block in compress(page, content_mask))
        for page, content_mask in zip(
            pages, np.split(is_content, counts_to_offsets(lengths)[1:-1]), strict=True
        )
    ]
