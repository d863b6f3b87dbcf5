"""Queries that run each operator on a full table with production settings, given a session and a data directory."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.llm import corpus
from candlemill.llm.columns import utf8_bytes
from candlemill.llm.corpus import held_out, read_table, filter_training_rows
from candlemill.llm.exact_dedup import find_duplicate_groups
from candlemill.llm.language import fit_language_model
from candlemill.llm.packing import pack_documents
from candlemill.llm.piece_lattice import PieceVocabulary
from candlemill.llm.piece_sampling import PieceSampler
from candlemill.llm.search import build_index, quantise_vector
from candlemill.llm.sharding import write_shuffled_shards
from candlemill.llm.simhash import find_near_duplicate_groups
from candlemill.llm.token_store import write_token_store
from candlemill.llm.tokenization import resolve_tokenizer_path
from candlemill.llm.toxicity import calibrate_thresholds, fit_toxicity
from candlemill.llm.warc import read_archives, write_archives
from candlemill.sources.scratch import new_scratch_path, staged


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each document's toxicity score with 0.5 (``predicted``) and its language's threshold (``flagged``)."""
    documents = read_table(spark, data_dir, "documents")
    labels = filter_training_rows(read_table(spark, data_dir, "labels"))
    scored = staged(
        documents.select(
            "doc_id", "lang", fit_toxicity(documents, labels).score().alias("score")
        )
    )
    threshold = calibrate_thresholds(scored, labels).of("lang")
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
        threshold.alias("threshold"),
        (F.col("score") >= threshold).alias("flagged"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, using a model fitted on the training split."""
    documents = read_table(spark, data_dir, "documents")
    predictions = documents.select(
        "doc_id",
        fit_language_model(filter_training_rows(documents)).predict().alias("verdict"),
    )
    return predictions.select("doc_id", held_out(), "verdict.*").toDF(
        "doc_id", "held_out", "lang_pred", "score"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, identify the row retained by deduplication and count the rows with the same text."""
    return find_duplicate_groups(read_table(spark, data_dir, "documents"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking 3-word-shingle fingerprints within Hamming distance 3."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, fetch each by key, and return its offset, token count and checksum."""
    documents = read_table(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(corpus.WORD_TOKENIZER)
    store = write_token_store(
        documents, new_scratch_path(spark, "tokens"), tokenizer_path, end_id=2
    )
    return store.fetch(store.keys(), copy="copy").selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into 16 shards of equal row counts, and return each document's position, size and checksum."""
    shards = write_shuffled_shards(
        read_table(spark, data_dir, "documents"), new_scratch_path(spark, "shards"), 16
    )
    return shards.select(
        "doc_id",
        (F.length(utf8_bytes("text")).cast("long") + 1).alias("size"),
        F.crc32(utf8_bytes("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens, and return each piece's position and checksum."""
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(corpus.WORD_TOKENIZER),
        end_id=0,
    )
    return pieces.selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
    )


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a segmentation of every document, and check that its ids decode to the original text."""
    sampler = PieceSampler(
        PieceVocabulary.load(resolve_tokenizer_path(corpus.PIECE_MODEL))
    )
    sampled = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", sampler.round_trip().alias("trip")
    )
    return sampled.selectExpr(
        "doc_id",
        "trip.ids",
        "size(trip.ids) AS n_pieces",
        "trip.decoded = coalesce(text, '') AS lossless",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours of every hundredth embedding by inner product, with vectors quantised to 1/1024."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise_vector("embedding", 1024).alias("vector")
    )
    index = build_index(vectors)
    return index.top_k(index.members.filter("id % 100 = 0"), k=10).withColumnRenamed(
        "id", "vec_id"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read back each page's record metadata. Corrupt records fail the query."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return read_archives(spark, archive_dir).selectExpr(
        "bigint(key) AS page_id",
        "payload_bytes",
        "substring_index(payload_digest, ':', -1) AS payload_digest",
        "if(status = 'ok', record_type, raise_error(concat_ws(' ', status, archive, offset))) AS record_type",
        "bigint(refers_to_key) AS refers_to",
    )


def sql_definitions() -> dict[str, str]:
    """Load the DuckDB statement for each query that has a SQL equivalent, keyed by function name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*.sql")
    }
