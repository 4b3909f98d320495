"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the directory of input
tables. All stages except the last return only the columns of ``documents``. Every stage returns an
empty result for empty input.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, size, when

from tallyguard.llm.decontamination import find_leaks
from tallyguard.llm.expressions import WORD_PATTERN
from tallyguard.llm.jaccard_join import drop_near_duplicates
from tallyguard.llm.line_dedup import remove_repeated_line_chunks
from tallyguard.llm.packing import tokenize_and_split, pack_pieces
from tallyguard.llm.quality_ranker import flag_low_scores, score_documents
from tallyguard.llm.queries import (
    QUALITY_THRESHOLD,
    train_quality_ranker,
    packing_encoding,
)
from tallyguard.llm.runtime import prompt_shuffle_cleanup
from tallyguard.llm.shingles import ShingleSimilarity
from tallyguard.session import build_session
from tallyguard.sources.files import FileSystemClient
from tallyguard.sources.inputs import read_input
from tallyguard.sources.scratch import Scratch, generate_unique_name

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    The classifier is trained on the labelled documents in ``sf_dir``. Scores depend only on the
    full text, so identical texts get the same result regardless of id. Null text is scored as empty.
    """
    scored = score_documents(
        docs.select(*DOCUMENT_COLUMNS), train_quality_ranker(spark, sf_dir)
    )
    flagged = flag_low_scores(scored, safe_from=QUALITY_THRESHOLD)
    return flagged.filter("NOT rejected").select(*DOCUMENT_COLUMNS)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove blocks of lines that occur earlier in the corpus, and drop documents left empty.

    ``n_chars`` is recomputed for modified texts. Null and empty texts pass through unchanged, and
    rows with the same id and text get the same result.
    """
    is_unchanged = col("n_removed_lines") == 0
    return (
        remove_repeated_line_chunks(docs.select(*DOCUMENT_COLUMNS))
        .filter(is_unchanged | col("text").rlike(WORD_PATTERN))
        .withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(length("text"))
        )
        .select(*DOCUMENT_COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicate documents, keeping the smallest id in each cluster.

    Documents match when their five-word shingles have a Jaccard similarity of at least 80 percent.
    Null ids sort last. One copy of each duplicate row is kept. Texts without words never match.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), ShingleSimilarity(words=5, percent=80)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Null and empty texts are kept."""
    benchmark = read_input(spark, sf_dir, "benchmark")
    checked_docs = find_leaks(docs.select(*DOCUMENT_COLUMNS), benchmark)
    return checked_docs.filter(size("leaks") == 0).drop("leaks")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a packed sequence.

    Null text yields only the end-of-text token. Use ``assemble_sequences`` to combine the pieces
    into one row per sequence.
    """
    return pack_pieces(tokenize_and_split(docs, packing_encoding(spark)))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output as Parquet under ``folder``.

    ``folder`` defaults to a new directory in the cluster's shared scratch space. Each completed
    stage writes a manifest, ``<stage>.json``, with its output path, so rerunning with the same
    folder resumes an interrupted run. Raises ``ValueError`` if the folder holds stages built from
    a different input.
    """
    folder = folder or Scratch(spark, "corpus_stages").path
    fs = FileSystemClient(spark, folder)
    input_path = f"{sf_dir}/documents.parquet"
    with prompt_shuffle_cleanup(spark):
        for name, stage in STAGES:
            manifest_path = f"{folder}/{name}.json"
            if not fs.exists(manifest_path):
                output_path = f"{folder}/{generate_unique_name(name)}"
                stage(spark, spark.read.parquet(input_path), sf_dir).write.parquet(
                    output_path
                )
                fs.write_text(
                    manifest_path,
                    json.dumps({"source": input_path, "result": output_path}),
                )
            manifest = json.loads(fs.read_text(manifest_path))
            if manifest["source"] != input_path:
                raise ValueError(
                    f"{manifest_path} was made from {manifest['source']}, not from {input_path}"
                )
            input_path = manifest["result"]
    return spark.read.parquet(input_path)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "folder", help="where the stages are kept; name it again to resume"
    )
    options = parser.parse_args()
    packed = run(build_session("corpus-pipeline"), options.data_dir, options.folder)
    token_count, sequence_count = (
        packed.agg(F.sum("length"), F.max("sequence_id") + 1).fillna(0).first()
    )
    print(
        f"{token_count} tokens in {sequence_count} sequences; see {options.folder}/packing.json"
    )


if __name__ == "__main__":
    main()
