"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and processes the previous stage's full output. All but
the last return the columns of ``documents``; the last returns each text chunk's sequence position.
When run as a script, this writes the cleaned documents and the token ids of the packed sequences.

Every stage handles texts of any length without truncation, returns empty output for empty input,
and tolerates extra columns and null or duplicate ids.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advertmart.llm.corpus import read_corpus, materialize_with_cleanup
from advertmart.llm.decontamination import decontaminate
from advertmart.llm.near_duplicates import drop_near_duplicates
from advertmart.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from advertmart.llm.personal_data import replace_personal_data
from advertmart.llm.quality import keep_good_documents, learn_quality_rules
from advertmart.llm.queries import (
    EXAMPLE_SURROGATE_KEY,
    PACKED_END_ID,
    SURROGATE_KEY_SETTING,
    TRAINING_TOKENIZER,
    get_surrogate_key,
)
from advertmart.llm.vocabulary import resolve_tokenizer_path
from advertmart.session import build_session
from advertmart.sources.tables import table_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or the rules learned from ``labels``.

    Null and empty texts fail the minimum word count. Duplicate rows get the same result.
    """
    rules = learn_quality_rules(docs, read_corpus(spark, data_dir, "labels"))
    return keep_good_documents(docs, rules)


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document from each cluster of exact and near duplicates.

    The document with the lowest id is kept, with nulls first; identical rows collapse to one. Null
    and empty texts count as duplicates of each other.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose word overlap with ``benchmark`` is at or above the threshold.

    Null and empty texts are kept. Duplicate rows get the same result.
    """
    return decontaminate(docs, read_corpus(spark, data_dir, "benchmark"))


def hide_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace personal data with surrogates and update ``n_chars`` where it is not null.

    No rows are dropped. Null and empty texts are unchanged, and duplicate rows get the same text.
    """
    pseudonymized_df = replace_personal_data(
        docs, get_surrogate_key(spark), with_count=False
    )
    length = F.coalesce(F.length("text"), "n_chars")
    return pseudonymized_df.withColumn(
        "n_chars", F.when(F.isnotnull("n_chars"), length)
    )


def pack(
    spark: SparkSession, docs: DataFrame, data_dir: str, with_ids: bool = False
) -> DataFrame:
    """Tokenize and split documents, then assign each chunk a position in a training sequence.

    A null or empty text yields one chunk holding only the end token. Duplicate rows are all packed.
    """
    tokenizer_path = resolve_tokenizer_path(TRAINING_TOKENIZER)
    return pack_pieces(
        tokenize_and_split(docs, tokenizer_path, PACKED_END_ID, with_ids=with_ids)
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", drop_contaminated),
    ("personal_data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to ``documents``, materializing each stage's output as Parquet."""
    return _run_stages(spark, sf_dir, STAGES)


def write_training_data(spark: SparkSession, data_dir: str, target: str) -> None:
    """Write the cleaned ``documents`` and their ``sequences`` as new tables in ``target``.

    Each sequence has its token ``ids`` and the ``doc_ids`` and ``offsets`` of its chunks. The
    session must be configured with its own secret key for generating surrogates.
    """
    if get_surrogate_key(spark) in ("", EXAMPLE_SURROGATE_KEY):
        raise ValueError(
            f"Set {SURROGATE_KEY_SETTING}, or anyone could test guesses at originals"
        )
    docs = _run_stages(spark, data_dir, STAGES[:-1])
    docs.write.parquet(table_path(target, "documents"))
    sequences = assemble_sequences(pack(spark, docs, data_dir, with_ids=True))
    sequences.write.parquet(table_path(target, "sequences"))


def _run_stages(
    spark: SparkSession, data_dir: str, stages: Sequence[tuple[str, Callable]]
) -> DataFrame:
    """Run ``stages`` in order, freeing each one's input and scratch tables once it is written."""
    if not stages:
        return read_corpus(spark, data_dir, "documents")
    *upstream, (_, stage) = stages
    return materialize_with_cleanup(
        spark, lambda: stage(spark, _run_stages(spark, data_dir, upstream), data_dir)
    )


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "target", help="new folder for the tables documents and sequences"
    )
    args = parser.parse_args()
    write_training_data(build_session(), args.data, args.target)


if __name__ == "__main__":
    main()
