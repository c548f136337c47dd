"""Queries that run the corpus operators on a data directory's tables and return compact, easily compared results.

Texts, spans and token ids are summarised as counts and checksums. Call the operators directly for the full values.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    floor,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from monthwise.llm.corpus import read_corpus_table, tokenizer_path
from monthwise.llm.decontamination import find_contamination
from monthwise.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_language,
)
from monthwise.llm.lattice import Vocabulary
from monthwise.llm.line_dedup import remove_repeated_runs
from monthwise.llm.packing import SequenceLimits, pack_examples
from monthwise.llm.pii import find_personal_data
from monthwise.llm.sharding import assign_shards, equal_weights, rendezvous_shard
from monthwise.llm.simhash import group_near_duplicates
from monthwise.llm.token_files import read_token_files, write_token_files
from monthwise.llm.tokens import TOKEN
from monthwise.llm.top_k import all_finite, search_top_k
from monthwise.llm.warc_fixity import FixityTree, audit_replica
from monthwise.storage.folder import get_output_folder
from monthwise.storage.stages import run_concurrently

BASE_KINDS = ("email", "ip", "card", "phone")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of its email, IPv4, card and phone matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ],
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans("pii_spans").alias("spans"),
    )


def documents_without_repeated_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of 3 lines or 50 words from each document, and report which lines were removed."""
    return remove_repeated_runs(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "text",
        size("removed_lines").cast("long").alias("n_removed_lines"),
        array_join("removed_lines", ",").alias("removed_lines"),
    )


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours by inner product, excluding itself, for each embedding with an id divisible by 50.

    Components are floored to multiples of 1/256, so the scores are integers and reproducible across machines.
    """
    quantised = transform("embedding", lambda x: floor(x.cast("double") * 256))
    vectors = read_corpus_table(spark, data_dir, "embeddings").filter(
        all_finite("embedding")
    )
    vectors = vectors.select("vec_id", quantised.alias("embedding"))
    return search_top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def damaged_records(
    spark: SparkSession,
    data_dir: str,
    replica_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the records that differ between a replica and the WARC archives in ``<data_dir>/original``.

    The replica defaults to ``<data_dir>/replica``. Both Merkle trees are written under ``output_dir``.
    """
    folder = get_output_folder(spark, output_dir)
    archives = {
        "original_tree": f"{data_dir}/original",
        "replica_tree": replica_dir or f"{data_dir}/replica",
    }
    build_jobs = [
        partial(FixityTree.build, spark, path, (folder / tree).path)
        for tree, path in archives.items()
    ]
    return audit_replica(*run_concurrently(spark, *build_jobs))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its connected component at Hamming distance <= 2."""
    groups = group_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and summarise the matching benchmark items."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark, window=13, min_percent=5).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(
            array_join(sort_array(col("item_ids").cast("array<string>")), ","), 256
        ).alias("items_sha256"),
        "contaminated",
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as Arrow token files, then read back each document's offset, token count and checksum."""
    path = get_output_folder(spark, output_dir).path
    tokenizer_file = tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"), path, tokenizer_file, end_id=0
    )
    return read_token_files(spark, path).select(
        "doc_id",
        "start",
        (length("token_ids") / TOKEN.itemsize).cast("long").alias("n_tokens"),
        crc32("token_ids").alias("ids_crc32"),
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position and checksum of each document chunk after packing into 4096-token sequences."""
    chunks = pack_documents(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return chunks.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def language_predictions(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict every document's language. The third of the documents marked ``held_out`` is excluded from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_language(
        docs, train_language_identifier(docs.filter(~_is_held_out()), tokenizer_dir)
    )
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def shard_assignment(
    spark: SparkSession, data_dir: str, n_shards: int = 40
) -> DataFrame:
    """Assign each document a shard and slot by id, and report its shard for ``n_shards + 1`` shards as well."""
    text = coalesce("text", lit(""))
    summaries = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + 16).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("key").alias("law"),
    )
    new_shard = rendezvous_shard("doc_id", equal_weights(n_shards + 1))
    return assign_shards(
        summaries, equal_weights(n_shards), unique_keys=True
    ).withColumn("grown_shard", new_shard)


def train_language_identifier(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> LanguageModel:
    """Train a language identification model on labelled documents, using the multilingual byte-level vocabulary."""
    vocabulary = Vocabulary.from_rank_file(
        tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    return fit_language_model(documents, vocabulary)


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Chunk plain-text documents and pack them into 4096-token sequences. All tokens contribute to the loss."""
    limits = SequenceLimits(tokens=4096, segments=256, loss_tokens=4096)
    chunks = pack_examples(
        documents,
        tokenizer_path("word_bpe_49k.json", tokenizer_dir),
        end_id=2,
        limits=limits,
    )
    return chunks.withColumn("ids_crc32", crc32("token_ids"))


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
