"""Turn raw documents into packed training sequences in four stages, materializing each before the next begins.

Every stage except the last preserves its input columns. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from spinledger.llm.frames import StepScratch, read_table, temp_column_name
from spinledger.llm.jaccard import drop_near_duplicates
from spinledger.llm.language import fit_language_model, keep_languages
from spinledger.llm.passages import remove_duplicate_passages
from spinledger.llm.queries import pack_documents
from spinledger.session import build_session


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently identified as one of the languages in the corpus's `lang` column.

    Texts that are null, empty or contain no letters are dropped. `lang` and `doc_id` may be null or duplicated.
    If no document is labelled, there is no training data, so every document containing a letter is kept.
    """
    model = fit_language_model(docs)
    return (
        keep_languages(docs, model)
        if model.languages
        else docs.filter(col("text").rlike(r"\p{L}"))
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id in each group.

    Texts without words are all kept. Rows with a null id are dropped, and duplicate ids keep the maximum text.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that also occur under a smaller id, and drop documents left with no words.

    `n_chars` is recomputed for modified documents. All others are unchanged, including null and empty texts.
    Null and duplicate ids are handled as in `drop_copies`.
    """
    passages_col = temp_column_name()
    is_modified = size(passages_col) > 0
    cleaned = remove_duplicate_passages(docs, report=passages_col).filter(
        ~is_modified | col("text").rlike(r"\S")
    )
    if "n_chars" in docs.columns:
        n_chars = when(is_modified, length("text")).otherwise(col("n_chars"))
        cleaned = cleaned.withColumn(
            "n_chars", n_chars.cast(docs.schema["n_chars"].dataType)
        )
    return cleaned.drop(passages_col)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per document chunk with its token ids.

    A null or empty text becomes a single end token. Null and duplicate document ids are handled as in `drop_copies`.
    """
    return pack_documents(docs)


STAGES = [
    ("language_id", filter_languages),
    ("jaccard_join", drop_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `<sf_dir>/documents.parquet`. Only the last stage's table outlasts the run."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with StepScratch(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return scratch.result(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.tables).write.parquet(args.output)
