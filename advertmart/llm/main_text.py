"""Extract the main text of web pages by labelling leaf blocks with a conditional random field."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertmart.llm import arrays
from advertmart.llm.corpus import hash_sample, text_or_empty
from advertmart.llm.crf import ChainModel, fit_chain_model
from advertmart.llm.page_blocks import make_block_reader

MAX_TRAINING_PAGES = 2_000

_CHAIN_SCHEMA = "features array<array<string>>, links array<int>, labels array<int>"
_CHAIN_ARROW_SCHEMA = pa.schema(
    {
        "features": pa.list_(pa.list_(pa.string())),
        "links": pa.list_(pa.int32()),
        "labels": pa.list_(pa.int32()),
    }
)


def train_extractor(
    labelled_pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> ChainModel:
    """Train a model on pages with ``html`` and the expected ``main_text``, one block per line.

    Uses a hash-based sample of at most ``max_pages`` pages. Pages with a null in either column are
    ignored, and a model trained on empty input extracts no text.
    """

    def to_chains(batches: arrays.Batches) -> arrays.Batches:
        read_blocks = make_block_reader()
        for batch in batches:
            chains = []
            for page in batch.to_pylist():
                blocks, main_lines = read_blocks(page["html"]), set(
                    page["main_text"].split("\n")
                )
                chain = {
                    "features": [block.features for block in blocks],
                    "links": [int(block.follows_sibling) for block in blocks],
                    "labels": [int(block.text in main_lines) for block in blocks],
                }
                chains.append(chain)
            yield pa.RecordBatch.from_pylist(chains, _CHAIN_ARROW_SCHEMA)

    pages = labelled_pages.select("html", "main_text").dropna()
    sample_df = hash_sample(pages, max_pages, *pages.columns)
    chains = sample_df.mapInArrow(to_chains, _CHAIN_SCHEMA).toArrow()
    return fit_chain_model(*(column.combine_chunks() for column in chains.columns))


def extract_main_text(pages: DataFrame, model: ChainModel) -> DataFrame:
    """Replace ``html`` with ``text``: the blocks the model selects, in page order, one per line.

    Character references are decoded, and whitespace within a block, including ``<br>``, collapses
    to one space. Scripts, styles, controls and hidden elements are skipped. A null or empty page,
    or one without main text, yields an empty string. Rows are processed independently, without a
    shuffle.
    """

    def extract(html_batch: pa.Array) -> pa.Array:
        read_blocks, texts = make_block_reader(), []
        for html in html_batch:
            blocks = read_blocks(html.as_py())
            labels = model.decode(
                [b.features for b in blocks], [b.follows_sibling for b in blocks]
            )
            texts.append(
                "\n".join(block.text for block, label in zip(blocks, labels) if label)
            )
        return pa.array(texts, pa.string())

    text = F.arrow_udf(extract, "string")(F.make_valid_utf8(text_or_empty("html")))
    return pages.withColumn("text", text).drop("html")
