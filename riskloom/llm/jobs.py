"""Named jobs for the corpus operators. Each takes a SparkSession and a data directory, and reads its tables in full."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    regexp_extract,
    regexp_replace,
    sha2,
    trim,
)

from riskloom.llm.language_model import train_and_score
from riskloom.llm.maxscore import quantize, search_top_k
from riskloom.llm.packing import pack_documents
from riskloom.llm.quality import DEFECTS, score_document_quality
from riskloom.llm.segmentation import sample_segmentations
from riskloom.llm.simhash import near_duplicate_groups
from riskloom.llm.substrings import remove_duplicate_substrings
from riskloom.llm.tables import read_corpus_table
from riskloom.llm.url_reputation import Rule, classify_urls

URL_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
# A page's document id is the last segment of its URL path, as in /en/42, /en/42/ or /en/42.html.
_URL_DOC_ID_PATTERN = r"://[^?#]*/(\d+)(?:\.html|/)?(?:[?#]|\z)"


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked. A page whose document has a defect label counts against its host."""
    pages = read_corpus_table(spark, data_dir, "pages")
    doc_labels = (
        read_corpus_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(expr(f"bool_or({' OR '.join(DEFECTS.values())}) AS is_bad"))
    )
    page_docs = pages.select(
        "page_id",
        "url",
        regexp_extract("url", _URL_DOC_ID_PATTERN, 1).try_cast("long").alias("doc_id"),
    )
    # Exclude null join keys to avoid skew: they would all be shuffled to the same task.
    labelled = page_docs.filter("doc_id IS NOT NULL").join(doc_labels, "doc_id", "left")
    return classify_urls(
        labelled.unionByName(
            page_docs.filter("doc_id IS NULL"), allowMissingColumns=True
        ),
        URL_RULES,
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and token id checksum."""
    packed = pack_documents(read_corpus_table(spark, data_dir, "documents"))
    checksum = crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample different SentencePiece segmentations of each document and validate them by decoding."""
    return sample_segmentations(read_corpus_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, using ``source`` as the host and ``lang`` as the path."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_document_quality(
        docs, read_corpus_table(spark, data_dir, "labels"), host="source", path="lang"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a trigram model, holding out 10% from training by a checksum of the id."""
    return train_and_score(
        read_corpus_table(spark, data_dir, "documents"),
        expr("crc32(string(doc_id)) % 10 != 0"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbors of every 50th embedding by quantized inner product, excluding self-matches."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding").alias("vector")
    )
    return search_top_k(vectors.filter("vec_id % 50 = 0"), vectors)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component of near duplicates."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def substring_dedup_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as duplicates of passages in earlier documents, and hash the rest."""
    deduplicated = remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"[\x09-\x0D]\s*| \s+", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )
