"""Text preprocessing pipeline: language filtering, deduplication, decontamination and tokenization.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and processes
the full output of the previous stage. All stages but the last preserve the input columns, including
extra columns with any name. Texts are never truncated on read, and empty input gives empty output.

Stages that run Python code set a small Arrow batch size, unless the session already configures one.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm import bpe
from daybook.llm.decontamination import drop_contaminated
from daybook.llm.language_id import filter_by_language_score, train_language_model
from daybook.llm.near_duplicates import drop_near_duplicates
from daybook.llm.queries import read_corpus_table
from daybook.llm.suffix_dedup import remove_repeats
from daybook.llm.support.batches import configure_arrow_batch_size
from daybook.llm.support.scratch import Scratch, materialize_result
from daybook.session import build_session


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently identified as one of the corpus's labelled languages.

    Drops null texts, texts with no letters and texts that score no better than chance in every
    language. Documents with a null `lang` are scored normally, and duplicate rows get the same
    result. If the corpus has no labels, every text containing a letter is kept.
    """
    configure_arrow_batch_size(spark)
    return filter_by_language_score(docs, train_language_model(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest id.

    Null ids sort last, duplicate rows are kept once, and texts with no words are never grouped.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicated substring of at least 200 bytes and recompute `n_chars`.

    Documents left with no text are dropped, including both copies of a long duplicate row. Null
    and short texts are unchanged.
    """
    configure_arrow_batch_size(spark)
    return remove_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap passages in the `benchmark` table.

    Null and empty texts are kept, and duplicate rows get the same result.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `round_trip` (whether the ids decode to the original text).

    Existing columns with those names are overwritten. Null texts have no tokens, and duplicate
    rows are preserved.
    """
    configure_arrow_batch_size(spark)
    encoded_df = bpe.encode(docs, bpe.load_vocabulary(), decoded="round_trip")
    matches_text = F.col("round_trip") == F.coalesce("text", F.lit(""))
    return encoded_df.withColumns(
        {"n_tokens": F.size("token_ids"), "round_trip": matches_text}
    )


STAGES = [
    ("language_id", filter_by_language),
    ("minhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_quotes),
    ("bpe_encoding_and_decoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (last_name, last_stage) = STAGES
    with Scratch(spark, "corpus-pipeline") as scratch:
        for name, stage in cleaning_stages:
            docs = scratch.table(stage(spark, docs, sf_dir), name)
        return materialize_result(last_stage(spark, docs, sf_dir), last_name)


def main() -> None:
    """Run the pipeline on a folder of tables, and write its result."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
