"""Named corpus queries. Each applies one operator to a full table in a data directory and summarises the result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
)

from spinledger.llm import bpe
from spinledger.llm.archive_reader import read_index, read_records
from spinledger.llm.archive_writer import page_id_of, write_archives
from spinledger.llm.frames import deduplicate_by_id, read_table
from spinledger.llm.jaccard import jaccard_join
from spinledger.llm.language import fit_language_model, identify_languages
from spinledger.llm.packing import pack_sequences, explode_pieces
from spinledger.llm.passages import remove_duplicate_passages
from spinledger.llm.semantic import deduplicate_vectors
from spinledger.llm.sharding import assign_shards
from spinledger.llm.token_store import TokenStore, write_token_store
from spinledger.llm.tokens import get_tokenizer_path
from spinledger.sources.scratch import keep, new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and score, using a model trained without the 25% `held_out` split."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    encoded = bpe.encode(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path(WORD_TOKENIZER),
        decoded=True,
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and link count at Jaccard similarity >= 0.85 on four-word shingles."""
    return jaccard_join(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    return pack_documents(read_table(spark, data_dir, "documents")).drop("ids")


def pack_documents(documents: DataFrame) -> DataFrame:
    """Pack the given documents and return the columns of `packed_pieces` plus each piece's `ids`."""
    pieces = explode_pieces(
        pack_sequences(
            documents, get_tokenizer_path(WORD_TOKENIZER), end_id=1, capacity=2048
        )
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, fetch each by key, and return its offset, length and checksum."""
    store_path = new_scratch_path(spark, "tokens")
    write_token_store(
        read_table(spark, data_dir, "documents"),
        store_path,
        get_tokenizer_path(BYTE_TOKENIZER),
        end_id=2,
    )
    store = TokenStore.open(store_path)
    return store.fetch(store.keys(spark)).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archive packages, and read each record back by its byte range."""
    packages = write_archives(
        read_table(spark, data_dir, "pages"), new_scratch_path(spark, "archives")
    )
    return read_records(read_index(packages)).select(
        page_id_of("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page_id_of("refers_to").alias("refers_to"),
        "error",
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count, connected component and `kept` flag at cosine similarity >= 0.9."""
    return deduplicate_vectors(read_table(spark, data_dir, "embeddings"), threshold=0.9)


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document, and report what was removed."""
    cleaned = remove_duplicate_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        report="passages",
    )
    removed_words = aggregate(
        "passages",
        lit(0).cast("long"),
        lambda acc, passage: acc + passage.end_word - passage.start_word,
    )
    n_passages = F.size("passages").cast("long")
    return cleaned.select(
        "doc_id",
        n_passages.alias("n_passages"),
        removed_words.alias("removed_words"),
        "passages",
        "text",
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in eight shards of equal row count, clustered by language, source and size."""
    documents = deduplicate_by_id(read_table(spark, data_dir, "documents"))
    text = coalesce("text", lit(""))
    size = (octet_length(text) + 1).cast("long").alias("size")
    checksum = crc32(text).alias("text_crc32")
    metadata = keep(documents.select("doc_id", "lang", "source", size, checksum))
    return metadata.join(
        assign_shards(metadata, ["lang", "source", "size"], shards=8), "doc_id"
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )
