"""From raw documents to token ids that are ready for training.

Each stage consumes the full output of the previous one. Its result is written to shared storage as
Parquet and read back, so losing an executor never recomputes an earlier stage. Every stage except
the last preserves its input columns, including any extra ones, and all stages accept an empty
table.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromargin.errors import ArgumentError
from aeromargin.llm import byte_bpe
from aeromargin.llm.common.batches import sanitize_text
from aeromargin.llm.common.merges import resolve_tokenizer_path
from aeromargin.llm.common.storage import store
from aeromargin.llm.decontamination import drop_contaminated
from aeromargin.llm.jobs import BYTE_VOCABULARY, read_table
from aeromargin.llm.language_id import fit_languages, identify_language
from aeromargin.llm.near_duplicates import drop_near_duplicates
from aeromargin.llm.secret_scan import redact_secrets
from aeromargin.session import build_session, scratch_dir
from aeromargin.sources.folders import Folder

MIN_LANGUAGE_SCORE = 0.5

_INPUTS, _FINISHED = "_INPUTS", "_FINISHED"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose predicted language has a probability above ``MIN_LANGUAGE_SCORE``.

    The model is trained on the documents' own labels but predicts from the text alone. Null or
    empty texts, texts with no letters, and ties between languages are dropped. If no document is
    labeled, no model can be trained and every text containing a letter is kept.
    """
    languages = fit_languages(docs)
    if not languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    predictions = identify_language(_pack_rows(docs), languages)
    return predictions.filter(F.col("score") > MIN_LANGUAGE_SCORE).select("document.*")


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the lowest id per group.

    Null and empty texts form one group.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and update ``n_chars``. Rows without secrets are unchanged."""
    masked = F.col("document").withField("text", F.col("redacted"))
    if "n_chars" in docs.columns:
        length = F.length("redacted").cast(docs.schema["n_chars"].dataType)
        masked = masked.withField("n_chars", length)
    document = F.when(F.size("secrets") > 0, masked).otherwise(F.col("document"))
    return (
        redact_secrets(_pack_rows(docs))
        .select(document.alias("document"))
        .select("document.*")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and a round-trip decoding flag per document.

    A null or empty text has no tokens.
    """
    vocabulary = byte_bpe.Vocabulary.read(resolve_tokenizer_path(BYTE_VOCABULARY))
    return byte_bpe.round_trip(docs.select("doc_id", "text"), vocabulary).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == sanitize_text("text").cast("binary")).alias("round_trips"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_copy),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage writes to a subfolder of ``out_dir``, which defaults to a new folder under
    ``spark.checkpoint.dir``. Passing the ``out_dir`` of an interrupted run resumes from the first
    incomplete stage and moves its partial output aside. A folder with other content is rejected.
    """
    docs = read_table(spark, sf_dir, "documents")
    out = Folder(spark, out_dir or scratch_dir(spark))
    resuming = bool(out_dir) and _register_inputs(out, sf_dir)
    for name, stage in STAGES:
        stage_folder = out / name
        resuming = resuming and stage_folder.has(_FINISHED)
        if resuming:
            docs = spark.read.parquet(stage_folder.path)
            continue
        if stage_folder.exists():
            stage_folder.set_aside()
        docs = store(stage(spark, docs, sf_dir), stage_folder.path)
        stage_folder.mark(_FINISHED)
    return docs


def _register_inputs(out: Folder, sf_dir: str) -> bool:
    """Record the input fingerprints in ``out``. Return True if they match an earlier run's."""
    tables = (
        Folder(out.spark, sf_dir) / f"{name}.parquet"
        for name in ("documents", "benchmark")
    )
    manifest = "\n".join(f"{table.path} {table.fingerprint()}" for table in tables)
    if out.note(_INPUTS) == manifest:
        return True
    if set(out.names()) - {_INPUTS}:
        raise ArgumentError(
            f"{out.path} was not written from these inputs. Name a new folder."
        )
    out.mark(_INPUTS, manifest)
    return False


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select ``text`` and the full row as a struct, avoiding name collisions with added columns."""
    return docs.select("text", F.struct("*").alias("document"))


def main() -> None:
    """Run the pipeline from the command line, or with ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "out_dir", help="gets one table per stage; a stopped run resumes in it"
    )
    args = parser.parse_args()
    run(build_session(), args.data_dir, args.out_dir)


if __name__ == "__main__":
    main()
