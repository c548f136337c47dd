"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage is a function of ``(spark, docs, data_dir)``. All but the last preserve the input columns, including
extra columns of any name. Every stage processes texts without truncation, handles nulls in any column and
duplicate rows as documented by its operator, and returns an empty DataFrame for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, struct, when

from monthwise.cli import run_job
from monthwise.llm.corpus import read_corpus_table
from monthwise.llm.decontamination import drop_contaminated
from monthwise.llm.language_id import has_letter, identify_language
from monthwise.llm.line_dedup import remove_repeated_runs
from monthwise.llm.queries import train_language_identifier, pack_documents
from monthwise.llm.simhash import drop_near_duplicates
from monthwise.storage.folder import get_output_folder
from monthwise.storage.stages import run_stages

MIN_LANGUAGE_SCORE = 0.8


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep documents classified as one of the corpus languages with a probability of at least 80%.

    The classifier is trained on the documents' own labels, and missing labels are filled with its predictions.
    Null texts, texts without letters and texts in other languages are dropped. If there are no usable training
    labels, every text that contains a letter is kept.
    """
    model = train_language_identifier(docs)
    if not model.languages:
        return docs.filter(has_letter("text"))
    predictions = identify_language(
        docs.select("text", struct("*").alias("row")), model
    )
    labelled_row = col("row").withField("lang", coalesce("row.lang", "lang_pred"))
    return (
        predictions.filter(col("score") >= MIN_LANGUAGE_SCORE)
        .select(labelled_row.alias("row"))
        .select("row.*")
    )


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate runs of 3 lines or 50 words, keeping the first occurrence, and drop documents this leaves blank.

    ``n_chars`` is recomputed for modified documents. All others, including null and empty texts, are unchanged.
    """
    metadata = struct("*").withField("text", lit(None).cast("string"))
    cleaned = remove_repeated_runs(docs.select("doc_id", "text", metadata.alias("row")))
    is_unchanged = size("removed_lines") == 0
    n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
    row = col("row").withField("text", col("text")).withField("n_chars", n_chars)
    return (
        cleaned.filter(is_unchanged | col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row per SimHash group, choosing the smallest id. Texts without words form a single group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents with 5% or more of their words in 13-word benchmark passages. Texts without words are kept."""
    return drop_contaminated(
        docs, read_corpus_table(spark, data_dir, "benchmark"), window=13, min_percent=5
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each row into chunks positioned in 4096-token sequences. A null text yields only the end token."""
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", delete_repeated_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed chunks.

    Each stage's output is written as Parquet under the stage name and read by the next stage. With ``resume``, an
    interrupted run continues after its last completed stage.
    """
    folder = get_output_folder(spark, output_dir)
    stage_names = [name for name, _ in STAGES]

    def run_stage(index: int) -> None:
        name, stage = STAGES[index]
        docs = (
            folder.load(stage_names[index - 1])
            if index
            else read_corpus_table(spark, data_dir, "documents")
        )
        folder.save(name, stage(spark, docs, data_dir), large_rows=True)

    run_stages(
        folder,
        {name: partial(run_stage, index) for index, name in enumerate(stage_names)},
        resume,
    )
    return folder.load(stage_names[-1])


if __name__ == "__main__":
    run_job(
        {"run": run},
        "From raw documents to packed training sequences.",
        "corpus_pipeline.py",
    )
