"""The text operators with production settings on the tables of a folder.

Each function takes (spark, folder) and reads ``documents`` (doc_id, text, lang, source,
n_chars), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text) or ``pages``
(page_id, url, html) from it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import decontamination, filter_audit, fingerprints, languages, licenses, mixing, near_duplicates, page_text, repeats, secrets, token_files, toxicity
from tillroll.llm.frames import read_table
from tillroll.sources.store import job_dir

#: What the label table says about a document, in the order in which the chain predicts it.
CATEGORIES = {"low_quality": "quality = 0", "toxicity": "toxic = 1"}
#: Toxicity from which on a document is rejected.
TOXIC = 0.5


def toxicity_scores(spark: SparkSession, folder: str) -> Column:
    """Scores of the column ``text``, from models that learn from the folder's labels."""
    return toxicity.scores(F.col("text"), toxicity.train(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), CATEGORIES))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each document is toxic, and the scores behind it."""
    scored = read_table(spark, folder, "documents").select("doc_id", toxicity_scores(spark, folder).alias("scores"))
    return scored.select("doc_id", (F.col("scores.toxicity") >= TOXIC).alias("toxic"), "scores.toxicity", "scores.low_quality")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document gives to a mix of all sources by weight."""
    mixed = mixing.mix_sources(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, with the items and alignment scores."""
    return decontamination.benchmark_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts by pattern, a digest of their places, all spans."""
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", secrets.secret_spans(F.col("text"), secrets.train(secrets.training_samples(docs))).alias("secrets"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == secrets.KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    fixed = F.filter("secrets", lambda s: s["kind"] != secrets.KINDS.index("random"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(secrets.describe(fixed), 256).alias("base_sha256"), secrets.describe(F.col("secrets")).alias("spans"), count("random"))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of each document, and whether it stays."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return page_text.extract(read_table(spark, folder, "pages"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies, and for every twentieth id the
    number of other documents within three bits of its fingerprint."""
    compared = fingerprints.compare_with_edits(read_table(spark, folder, "documents"))
    counts = compared.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("n"))
    near = fingerprints.within_radius(compared.where("doc_id % 20 = 0"), counts)
    close = near.join(counts, near.found == counts.fingerprint).groupBy("query").agg((F.sum("n") - 1).alias("n_close"))
    rows = compared.join(close, (F.col("fingerprint") == F.col("query")) & (F.col("doc_id") % 20 == 0), "left")
    as_text = [F.lpad(F.lower(F.hex(c)), 16, "0").alias(c) for c in ("fingerprint", "edited_fingerprint")]
    return rows.select("doc_id", "n_chars", "edited_sha256", *as_text, "near_edited", "near_next", "n_close")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document. A quarter of the documents, by a checksum of the id, is
    kept out of training, so that the accuracy can be measured on them."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    network = languages.train(docs.where(~held_out))
    judged = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), languages.predicted(F.col("text"), network).alias("found"))
    return judged.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document states."""
    return licenses.scan(read_table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without the passages that occur more than once."""
    cut = repeats.without_repeats(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


#: The id that follows each document in token files.
END_OF_TEXT = 1


def tokenized_documents(spark: SparkSession, folder: str, tokenizer: str | None = None, target: str | None = None) -> DataFrame:
    """Where each document lies in token files of the corpus, with checksums of its ids as read
    back. ``tokenizer`` is by default word_bpe_49k.json in the folder that the environment
    variable TOKENIZER_DIR names; the files go to ``target``, a new folder."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = job_dir(spark, "tokens", target)
    token_files.write_tokens(read_table(spark, folder, "documents"), tokenizer, END_OF_TEXT, files)
    return token_files.with_checksums(token_files.read_tokens(spark, files))


_CAPITALS, _SIGNS, _INNER_BYTES = bytes(range(65, 91)), b"#$%&*|", bytes(range(0x80, 0xC0))


def _few_words(text: bytes) -> bool:
    return len(text.split()) < 50


def _repetitive(text: bytes) -> bool:
    words = text.split()
    return 100 * len(set(words)) < 65 * len(words)


def _shouting(text: bytes) -> bool:
    characters = len(text.translate(None, _INNER_BYTES))
    return 100 * (len(text) - len(text.translate(None, _CAPITALS))) > 5 * characters


def _holds_signs(text: bytes) -> bool:
    return any(sign in text for sign in _SIGNS)


#: Filters by letter: fewer than 50 words; under 65% different words; over 5% capitals; signs of
#: markup or code; a copy of an earlier document.
FILTERS = {"A": _few_words, "B": _repetitive, "C": _shouting, "D": _holds_signs, "E": None}


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each source in every order in which they can run."""
    masks = filter_audit.failed_filters(read_table(spark, folder, "documents"), FILTERS)
    return filter_audit.audit(masks, read_table(spark, folder, "labels"), "".join(FILTERS))
